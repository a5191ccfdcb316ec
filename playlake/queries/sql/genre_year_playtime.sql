WITH taken AS (
    SELECT account_id, steam_appid, igdb_id, playtime, unnest(coalesce(genres, ['(none)'])) AS genre,
        coalesce(year(make_timestamp(first_release_date * 1000000))::VARCHAR, '(none)') AS year
    FROM owned_games JOIN app_resolution USING (steam_appid) JOIN current_games USING (igdb_id)
), cells AS (
    SELECT account_id, igdb_id, playtime,
        coalesce(genre, '(all)') AS genre, coalesce(year, '(all)') AS release_year
    FROM taken GROUP BY account_id, steam_appid, igdb_id, playtime, CUBE (taken.genre, year)
)
SELECT genre, release_year, count(*) AS holdings, count(DISTINCT account_id) AS accounts,
    count(DISTINCT igdb_id) AS games, coalesce(sum(playtime), 0) / 60 AS hours
FROM cells
GROUP BY ALL
