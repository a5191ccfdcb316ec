-- Every owned and every wished-for app of every account.
SELECT account_id, steam_appid, title, true AS owned FROM owned_games
UNION ALL
SELECT account_id, steam_appid, title, false FROM wishlist_entries
