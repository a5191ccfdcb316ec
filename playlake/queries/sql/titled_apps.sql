-- Each held app with its smallest title and its game.
SELECT steam_appid, igdb_id, min(title) AS title
FROM app_resolution JOIN store_titles USING (steam_appid)
GROUP BY ALL
