SELECT steam_appid, recent_reviews_percent, recent_reviews_count,
    all_reviews_percent, all_reviews_count
FROM page_contents
WHERE is_current
