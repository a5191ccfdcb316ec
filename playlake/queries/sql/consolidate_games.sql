WITH sources AS (
    SELECT account_id, igdb_id, steam_appid, playtime, last_played::DOUBLE AS last_played,
        achievement_progress AS progress, all_reviews_percent, tags
    FROM loaded_store_rows
    JOIN app_resolution USING (steam_appid)
    LEFT JOIN (SELECT * FROM page_contents WHERE is_current) USING (steam_appid)
    UNION ALL BY NAME
    SELECT account_id, igdb_id, ps_np_title_id, playtime, last_played,
        trophy_weighted_progress AS progress
    FROM refresh_played_titles JOIN title_resolution USING (title)
), merged AS (
    SELECT account_id, igdb_id, min(steam_appid) AS steam_appid,
        min(ps_np_title_id) AS ps_np_title_id, sum(playtime) / 60 AS playtime_hours,
        max(last_played) AS last_played, max(progress) AS achievement_progress,
        max(all_reviews_percent) AS store_percent, flatten(list(tags)) AS store_tags
    FROM sources WHERE igdb_id IS NOT NULL GROUP BY ALL
)
SELECT account_id, igdb_id, steam_appid, ps_np_title_id, name AS title, playtime_hours, last_played,
    achievement_progress, coalesce(store_percent, rating) AS reviews_percent,
    summary AS description, array_to_string(platforms, '|') AS platforms,
    array_to_string(list_sort(list_distinct(list_concat(store_tags, genres, themes, keywords))), '|')
        AS tags,
    personal_rating
FROM merged
LEFT JOIN current_games USING (igdb_id)
LEFT JOIN current_ratings USING (account_id, igdb_id)
