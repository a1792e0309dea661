-- Raw records, those naming a director and an IMDb link, and those also lacking an episode count.
SELECT count(*) AS raw_records,
       count(*) FILTER (WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"'))
                         AND json_exists(record, '$."imdb_link"')) AS with_director_and_link,
       count(*) FILTER (WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"')) AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')) AS film_records
FROM wiki_records
