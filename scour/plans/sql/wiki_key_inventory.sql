-- Distinct raw keys: records holding each, those holding JSON null, and rank by key text.
WITH entries AS (SELECT record, unnest(json_keys(record)) AS key FROM wiki_records),
inv AS (
  SELECT key, count(*) AS records,
         count(*) FILTER (WHERE json_type(json_extract(record, '$."' || key || '"')) = 'NULL') AS null_values
  FROM entries GROUP BY key
)
SELECT key, records, null_values, CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS rank FROM inv
