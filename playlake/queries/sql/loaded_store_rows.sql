-- The library and wishlist rows that a refresh loads, before store pages are added.
SELECT account_id, steam_appid, title, true AS owned, playtime, last_played,
    achievement_progress, completed_achievements, total_achievements
FROM owned_games LEFT JOIN achievement_totals USING (account_id, steam_appid)
WHERE skipped IS NOT TRUE
    AND account_id NOT IN (SELECT account_id FROM load_violations WHERE table_name = 'steam_library')
UNION ALL BY NAME
SELECT account_id, steam_appid, title, false AS owned
FROM wishlist_entries
WHERE account_id NOT IN (SELECT account_id FROM load_violations WHERE table_name = 'steam_wishlist')
