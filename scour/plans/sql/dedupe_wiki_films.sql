-- The first film record in file order per IMDb id; records without an id form one group.
SELECT imdb_id, source_file, position, record FROM (
  SELECT CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END AS imdb_id, source_file, position, record,
         row_number() OVER (PARTITION BY CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END ORDER BY source_file, position) AS rn
  FROM wiki_records WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"')) AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')
) WHERE rn = 1
