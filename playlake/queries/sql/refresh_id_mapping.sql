SELECT account_id, igdb_id, steam_appid, ps_np_title_id
FROM (SELECT account_id, igdb_id, steam_appid
    FROM loaded_store_rows JOIN app_resolution USING (steam_appid))
FULL JOIN (SELECT account_id, igdb_id, ps_np_title_id
    FROM loaded_console_rows LEFT JOIN title_resolution USING (title))
USING (account_id, igdb_id)
