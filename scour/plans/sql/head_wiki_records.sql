-- The first five records in file order.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY source_file, position) - 1 AS ordinal, source_file, position, record
  FROM wiki_records
) WHERE ordinal < 5
