SELECT steam_appid, igdb_id, title, name, coalesce(score, 0) AS score,
    CASE WHEN current_games.igdb_id IS NULL THEN 'not_in_catalog'
        WHEN category IN (5, 6, 7) THEN 'side_content'
        WHEN coalesce(score, 0) < 50 THEN 'name_mismatch' ELSE 'ok' END AS verdict
FROM titled_apps
LEFT JOIN current_games USING (igdb_id)
LEFT JOIN title_similarities USING (title, name)
WHERE igdb_id IS NOT NULL
