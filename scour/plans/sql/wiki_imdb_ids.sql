-- The imdb_link string of each record and the leftmost 'tt' plus seven digits in it.
SELECT source_file, position,
       CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(record, '$.imdb_link') END AS imdb_link,
       CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END AS imdb_id
FROM wiki_records
