SELECT steam_appid, old.igdb_id AS old_igdb_id, today.igdb_id AS new_igdb_id,
    CASE WHEN old.igdb_id IS NULL THEN 'gained' WHEN today.igdb_id IS NULL THEN 'lost'
        ELSE 'moved' END AS change_kind,
    count(DISTINCT account_id) AS account_count
FROM link_decisions old
JOIN app_resolution today USING (steam_appid)
JOIN store_titles USING (steam_appid)
WHERE variant = 'early' AND old.igdb_id IS DISTINCT FROM today.igdb_id
GROUP BY ALL
