-- Each held app's game in three variants: by today's catalog, by the catalog that had landed
-- before April 2024, and by the URL substring test.
WITH apps AS (
    SELECT DISTINCT steam_appid FROM store_titles
), links AS (
    SELECT 'today' AS variant, steam_appid, igdb_id FROM store_links
    UNION ALL
    SELECT 'early', steam_appid, igdb_id FROM link_records WHERE landed_at < '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY fetched_at DESC, response_id DESC) = 1
        AND is_store_link
    UNION ALL
    SELECT 'substring', apps.steam_appid, igdb_id
    FROM store_links JOIN apps ON contains(url, '/' || apps.steam_appid)
), games AS (
    SELECT unnest(['today', 'substring']) AS variant, * FROM catalog_records WHERE is_current
    UNION ALL
    SELECT 'early', * FROM catalog_records WHERE landed_at < '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY igdb_id ORDER BY fetched_at DESC, response_id DESC) = 1
), choices AS (
    SELECT variant, steam_appid, count(igdb_id) AS link_count, any_value(igdb_id) AS only_game,
        first(igdb_id ORDER BY coalesce(total_rating_count, 0) DESC,
                coalesce(first_release_date, 1719792000), igdb_id)
            FILTER (response_id IS NOT NULL AND coalesce(category, 0) NOT IN (5, 6, 7)) AS best
    FROM (SELECT unnest(['today', 'early', 'substring']) AS variant, steam_appid FROM apps)
    LEFT JOIN links USING (variant, steam_appid)
    LEFT JOIN games USING (variant, igdb_id)
    GROUP BY ALL
)
SELECT variant, steam_appid, CASE link_count WHEN 1 THEN only_game ELSE best END AS igdb_id,
    link_count,
    CASE WHEN link_count = 0 THEN 'no_link' WHEN link_count = 1 THEN 'single'
        WHEN best IS NULL THEN 'no_candidate' ELSE 'ranked' END AS outcome
FROM choices
