SELECT account_id, steam_appid, title, igdb_id, name AS catalog_name,
    completed_achievements, total_achievements, achievement_progress
FROM owned_games
JOIN app_resolution USING (steam_appid)
LEFT JOIN current_games USING (igdb_id)
LEFT JOIN achievement_totals USING (account_id, steam_appid)
