WITH needed AS (
    SELECT 'raw_owned' AS source, account_id::VARCHAR AS request FROM raw_owned
    UNION SELECT 'raw_played', account_id::VARCHAR FROM raw_played
    UNION SELECT 'raw_wishlist', account_id || '|' || stop_page FROM wishlist_stops
    UNION SELECT 'raw_achievements', account_id || '|' || steam_appid FROM owned_games
    UNION SELECT 'raw_store_pages', steam_appid::VARCHAR FROM store_titles
    UNION SELECT 'raw_trophies', account_id || '|' || ps_np_title_id FROM played_titles
    UNION SELECT 'raw_title_searches', translate(title, '®™', '') FROM played_titles
)
SELECT source, request, count(response_id) AS failed_attempts, max(fetched_at) AS last_attempt
FROM needed LEFT JOIN routed_responses USING (source, request)
WHERE request IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (route != 'fail') = 0
