-- Each catalog game's distinct normalized genres, themes and keywords.
SELECT DISTINCT igdb_id, translate(lower(label), '/()'',<>:[]', ' ') AS label
FROM (SELECT igdb_id, unnest(list_concat(genres, themes, keywords)) AS label FROM current_games)
