WITH wished AS (
    SELECT account_id, id::BIGINT AS steam_appid, min(fetched_at) AS wished_at
    FROM (SELECT account_id, fetched_at, unnest(json_keys(doc)) AS id
        FROM usable_responses WHERE source = 'raw_wishlist')
    GROUP BY ALL
), bought AS (
    SELECT account_id, steam_appid, min(fetched_at) AS owned_at FROM library_elements GROUP BY ALL
)
SELECT steam_appid, count(*) AS wishers, count(owned_at) AS converted,
    count(owned_at) / count(*) AS conversion_rate,
    avg(epoch_us(owned_at) - epoch_us(wished_at)) / 86400e6 AS mean_days
FROM wished LEFT JOIN bought USING (account_id, steam_appid)
WHERE owned_at IS NULL OR owned_at > wished_at
GROUP BY ALL
