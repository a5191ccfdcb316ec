SELECT * REPLACE (
    array_to_string(platforms, '|') AS platforms,
    array_to_string(genres, '|') AS genres,
    array_to_string(themes, '|') AS themes,
    array_to_string(keywords, '|') AS keywords)
FROM current_games
