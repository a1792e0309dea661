-- Non-null userIds per film and rating value, rows with a NULL film or rating left out.
SELECT movieId, rating, count(userId) AS count
FROM user_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
