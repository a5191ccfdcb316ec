SELECT steam_appid, title, igdb_id, name, score,
    count(igdb_id) OVER (PARTITION BY steam_appid) AS candidate_count
FROM (SELECT steam_appid, title FROM titled_apps WHERE igdb_id IS NULL)
LEFT JOIN word_search_results USING (title)
LEFT JOIN title_similarities USING (title, name)
QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY score DESC, search_rank) = 1
