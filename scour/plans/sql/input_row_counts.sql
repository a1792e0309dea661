-- Row count of each input table.
SELECT 'wiki_records' AS source, count(*) AS rows FROM wiki_records
UNION ALL SELECT 'film_metadata', count(*) FROM film_metadata
UNION ALL SELECT 'user_ratings', count(*) FROM user_ratings
