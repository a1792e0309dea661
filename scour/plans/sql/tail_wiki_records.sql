-- The last five records in file order, with their places over the whole table.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY source_file, position) - 1 AS ordinal, source_file, position, record
  FROM wiki_records
) WHERE ordinal >= (SELECT count(*) FROM wiki_records) - 5
