WITH lists AS (
    SELECT CASE WHEN owned THEN 'steam_library' ELSE 'steam_wishlist' END AS table_name,
        'tags' AS column_name, tags AS labels
    FROM loaded_store_rows JOIN page_contents USING (steam_appid) WHERE is_current
    UNION ALL
    SELECT 'ps_played_titles', 'genres', genres FROM played_elements
    WHERE is_current AND account_id IN (SELECT account_id FROM loaded_console_rows)
    UNION ALL
    SELECT 'igdb_data', unnest(['platforms', 'genres', 'themes', 'keywords']),
        unnest([platforms, genres, themes, keywords])
    FROM current_games WHERE igdb_id IN (SELECT igdb_id FROM refresh_id_mapping)
)
SELECT table_name, column_name, label, count(*) AS occurrences, count(DISTINCT line) AS row_count
FROM (SELECT *, unnest(labels) AS label FROM (SELECT *, row_number() OVER () AS line FROM lists))
GROUP BY ALL
