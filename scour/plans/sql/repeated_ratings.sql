-- Rating rows stored more than once with identical values (NULLs equal).
SELECT userId, movieId, rating, "timestamp", count(*) AS copies
FROM user_ratings
GROUP BY userId, movieId, rating, "timestamp"
HAVING count(*) >= 2
