-- Per source file: raw records, film records, and film records kept by deduplication.
WITH films AS (
  SELECT source_file, row_number() OVER (PARTITION BY CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END ORDER BY source_file, position) AS rn
  FROM wiki_records WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"')) AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')
), raw AS (
  SELECT source_file, count(*) AS records, count(*) FILTER (WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"')) AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')) AS film_records
  FROM wiki_records GROUP BY source_file
)
SELECT raw.source_file, raw.records, raw.film_records,
       (SELECT count(*) FROM films WHERE films.source_file = raw.source_file AND rn = 1) AS kept_records
FROM raw
