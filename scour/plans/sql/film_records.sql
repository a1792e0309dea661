-- Records that are films: a director key, an imdb_link key and no episode-count key.
SELECT source_file, position, record FROM wiki_records WHERE (json_exists(record, '$."Director"') OR json_exists(record, '$."Directed by"')) AND json_exists(record, '$."imdb_link"') AND NOT json_exists(record, '$."No. of episodes"')
