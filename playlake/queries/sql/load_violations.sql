WITH entries AS (
    SELECT 'steam_library' AS table_name, account_id, steam_appid, title
    FROM library_elements WHERE is_current
    UNION ALL
    SELECT 'steam_wishlist', account_id, steam_appid, title FROM wishlist_elements
), broken AS (
    SELECT table_name, account_id, 'null_id' AS rule FROM entries WHERE steam_appid IS NULL
    UNION ALL
    SELECT table_name, account_id, 'null_title' FROM entries WHERE title IS NULL
    UNION ALL
    SELECT table_name, account_id, 'duplicate_id' FROM entries
    QUALIFY count(steam_appid) OVER (PARTITION BY table_name, account_id, steam_appid) > 1
    UNION ALL
    SELECT 'ps_played_titles', account_id, 'null_id' FROM played_titles WHERE ps_np_title_id IS NULL
)
SELECT *, count(*) AS entry_count FROM broken GROUP BY ALL
