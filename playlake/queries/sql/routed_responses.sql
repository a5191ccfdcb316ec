-- Every distinct landed response with its route. `doc` is the body where that is valid JSON.
WITH landed AS (
    SELECT 'raw_owned' AS source, * FROM raw_owned
    UNION ALL BY NAME SELECT 'raw_wishlist' AS source, * FROM raw_wishlist
    UNION ALL BY NAME SELECT 'raw_achievements' AS source, * FROM raw_achievements
    UNION ALL BY NAME SELECT 'raw_store_pages' AS source, * FROM raw_store_pages
    UNION ALL BY NAME SELECT 'raw_played' AS source, * FROM raw_played
    UNION ALL BY NAME SELECT 'raw_trophies' AS source, * FROM raw_trophies
    UNION ALL BY NAME SELECT 'raw_catalog_games' AS source, * FROM raw_catalog_games
    UNION ALL BY NAME SELECT 'raw_catalog_links' AS source, * FROM raw_catalog_links
    UNION ALL BY NAME SELECT 'raw_title_searches' AS source, * FROM raw_title_searches
), once AS (
    SELECT *, count(*) AS deliveries FROM landed GROUP BY ALL
), parsed AS (
    SELECT * REPLACE (
            make_timestamp(epoch_us(fetched_at)) AS fetched_at,
            make_timestamp(epoch_us(landed_at)) AS landed_at),
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM once
), judged AS (
    SELECT *, CASE
        WHEN source = 'raw_achievements' AND status = 400 AND doc IS NOT NULL THEN 'no_stats'
        WHEN status IS NULL OR status > 299 THEN 'status'
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN source = 'raw_store_pages' THEN NULL
        WHEN doc IS NULL THEN 'syntax'
        WHEN CASE source
            WHEN 'raw_owned' THEN json_type(doc, '$.response.games') = 'ARRAY'
            WHEN 'raw_wishlist' THEN json(doc)::VARCHAR = '[]' OR json_type(doc) = 'OBJECT'
                AND [k FOR k IN json_keys(doc) IF NOT regexp_full_match(k, '[0-9]{1,18}')] = []
            WHEN 'raw_achievements' THEN json_type(doc, '$.playerstats') = 'OBJECT'
            WHEN 'raw_played' THEN json_type(doc, '$.titles') = 'ARRAY'
            WHEN 'raw_trophies' THEN json_type(doc, '$.titles[0].trophyTitles') = 'ARRAY'
            WHEN 'raw_title_searches' THEN json_type(doc) = 'ARRAY'
            ELSE json_type(doc, '$.id') != 'NULL'
        END IS NOT TRUE THEN 'shape'
    END AS reason
    FROM parsed
)
SELECT *,
    CASE WHEN reason IS NULL THEN 'keep' WHEN reason = 'no_stats' THEN 'skip' ELSE 'fail' END
        AS route,
    concat_ws('|', account_id, page, steam_appid, ps_np_title_id, search_text) AS request
FROM judged
