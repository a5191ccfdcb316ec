SELECT coalesce(apps.account_id, titles.account_id) AS account_id,
    coalesce(apps.igdb_id, titles.igdb_id) AS igdb_id, steam_appid, ps_np_title_id,
    apps.igdb_id IS NULL AND steam_appid IS NOT NULL AND ps_np_title_id IS NOT NULL AS false_pair
FROM (SELECT * FROM loaded_store_rows JOIN legacy_app_resolution USING (steam_appid)) apps
FULL JOIN (
    SELECT * FROM loaded_console_rows LEFT JOIN title_resolution USING (title)
    WHERE position <= 250) titles
ON apps.account_id = titles.account_id AND apps.igdb_id IS NOT DISTINCT FROM titles.igdb_id
