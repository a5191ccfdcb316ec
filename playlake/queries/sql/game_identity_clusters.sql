WITH RECURSIVE links AS (
    SELECT DISTINCT igdb_id, steam_appid FROM store_links WHERE steam_appid IS NOT NULL
), reached(igdb_id, steam_appid) AS (
    SELECT * FROM links
    UNION
    SELECT reached.igdb_id, onward.steam_appid
    FROM reached JOIN links via USING (steam_appid) JOIN links onward ON onward.igdb_id = via.igdb_id
)
SELECT reached.igdb_id, min(links.igdb_id) AS cluster_id,
    count(DISTINCT links.igdb_id) AS game_count, count(DISTINCT steam_appid) AS app_count
FROM reached JOIN links USING (steam_appid)
GROUP BY ALL
