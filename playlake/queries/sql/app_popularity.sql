WITH owning AS (
    SELECT steam_appid, count(*) AS owners,
        list(playtime ORDER BY playtime) FILTER (playtime > 0) AS times
    FROM owned_games GROUP BY ALL
), wishing AS (
    SELECT steam_appid, count(*) AS wishers FROM wishlist_entries GROUP BY ALL
)
SELECT steam_appid, coalesce(owners, 0) AS owners, coalesce(len(times), 0) AS players,
    coalesce(wishers, 0) AS wishers, coalesce(list_sum(times), 0) AS total_minutes,
    times[(len(times) + 1) // 2] AS median_minutes,
    times[(9 * len(times) + 9) // 10] AS p90_minutes,
    rank() OVER (ORDER BY coalesce(owners, 0) DESC) AS owner_rank
FROM owning FULL JOIN wishing USING (steam_appid)
