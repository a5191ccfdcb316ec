SELECT account_id, steam_appid, title, minutes::DOUBLE AS playtime, last_played
FROM library_elements
WHERE is_current AND is_first AND steam_appid IS NOT NULL
