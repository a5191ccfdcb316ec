SELECT platform, platform_id, title, count(*) AS row_count,
    count(DISTINCT account_id) AS account_count
FROM (
    SELECT 'store' AS platform, steam_appid::VARCHAR AS platform_id, title, account_id, igdb_id
    FROM loaded_store_rows JOIN app_resolution USING (steam_appid)
    UNION ALL
    SELECT 'console', ps_np_title_id, title, account_id, igdb_id
    FROM loaded_console_rows LEFT JOIN title_resolution USING (title))
WHERE igdb_id IS NULL
GROUP BY ALL
