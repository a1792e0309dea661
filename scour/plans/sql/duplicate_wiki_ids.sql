-- IMDb ids held by several film records, the first of them in file order and its exact copies.
WITH films AS (
  SELECT CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END AS imdb_id, source_file, position, record,
         row_number() OVER (PARTITION BY CASE WHEN json_type(record, '$.imdb_link') = 'VARCHAR' THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '') END ORDER BY source_file, position) AS rn
  FROM wiki_records WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"')) AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')
), firsts AS (SELECT imdb_id, source_file, position, record FROM films WHERE rn = 1)
SELECT f.imdb_id, count(*) AS records, first(k.source_file) AS first_file, first(k.position) AS first_position,
       count(*) FILTER (WHERE f.rn > 1 AND f.record = k.record) AS exact_copies
FROM films f JOIN firsts k ON f.imdb_id = k.imdb_id
WHERE f.imdb_id IS NOT NULL
GROUP BY f.imdb_id
HAVING count(*) >= 2
