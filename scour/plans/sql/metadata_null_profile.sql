-- Nulls per metadata column against the row count; a column stays below 90% nulls.
WITH n AS (SELECT count(*) AS rows FROM film_metadata)
SELECT 'adult' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE adult IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE adult IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE adult IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'belongs_to_collection' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE belongs_to_collection IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE belongs_to_collection IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE belongs_to_collection IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'budget' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE budget IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE budget IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE budget IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'genres' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE genres IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE genres IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE genres IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'homepage' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE homepage IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE homepage IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE homepage IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'id' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE id IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE id IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE id IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'imdb_id' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE imdb_id IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE imdb_id IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE imdb_id IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'original_language' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE original_language IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE original_language IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE original_language IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'original_title' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE original_title IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE original_title IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE original_title IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'overview' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE overview IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE overview IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE overview IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'popularity' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE popularity IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE popularity IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE popularity IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'poster_path' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE poster_path IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE poster_path IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE poster_path IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'production_companies' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE production_companies IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE production_companies IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE production_companies IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'production_countries' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE production_countries IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE production_countries IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE production_countries IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'release_date' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE release_date IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE release_date IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE release_date IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'revenue' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE revenue IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE revenue IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE revenue IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'runtime' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE runtime IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE runtime IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE runtime IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'spoken_languages' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE spoken_languages IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE spoken_languages IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE spoken_languages IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'status' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE status IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE status IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE status IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'tagline' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE tagline IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE tagline IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE tagline IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'title' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE title IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE title IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE title IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'video' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE video IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE video IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE video IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'vote_average' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE vote_average IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE vote_average IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE vote_average IS NULL) < 0.9 * n.rows AS kept FROM n
UNION ALL
SELECT 'vote_count' AS column_name, n.rows, (SELECT count(*) FROM film_metadata WHERE vote_count IS NULL) AS nulls, CASE WHEN n.rows > 0 THEN (SELECT count(*) FROM film_metadata WHERE vote_count IS NULL) / n.rows ELSE 0.0 END AS null_fraction, (SELECT count(*) FROM film_metadata WHERE vote_count IS NULL) < 0.9 * n.rows AS kept FROM n
