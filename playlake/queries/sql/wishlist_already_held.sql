SELECT account_id, steam_appid, igdb_id,
    EXISTS (SELECT 1 FROM owned_games o
        WHERE o.account_id = w.account_id AND o.steam_appid = w.steam_appid) AS owns_app,
    EXISTS (SELECT 1 FROM owned_games o JOIN app_resolution r USING (steam_appid)
        WHERE o.account_id = w.account_id AND o.steam_appid != w.steam_appid
            AND r.igdb_id = w.igdb_id) AS owns_other_app,
    EXISTS (SELECT 1 FROM played_titles p JOIN title_resolution r USING (title)
        WHERE p.account_id = w.account_id AND r.igdb_id = w.igdb_id) AS played_on_console
FROM (SELECT * FROM wishlist_entries JOIN app_resolution USING (steam_appid)) w
WHERE owns_app OR owns_other_app OR played_on_console
