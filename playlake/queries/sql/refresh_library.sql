SELECT * EXCLUDE (tag_count)
FROM loaded_store_rows
LEFT JOIN store_review_stats USING (steam_appid)
LEFT JOIN store_page_details USING (steam_appid)
WHERE owned
