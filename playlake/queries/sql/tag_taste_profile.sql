SELECT account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY sum(playtime) DESC, tag))::INT AS rank,
    tag, sum(playtime) AS minutes, count(*) AS app_count, sum(playtime) / total AS share
FROM (SELECT *, sum(playtime) OVER (PARTITION BY account_id) AS total
    FROM owned_games WHERE playtime > 0)
JOIN app_tags USING (steam_appid)
GROUP BY account_id, tag, total
QUALIFY rank <= 5
