-- One row per account and game of the sheets, labels as lists.
SELECT account_id, igdb_id, min(title) AS title,
    coalesce(max(playtime_hours) FILTER (isfinite(playtime_hours)), 0) AS playtime_hours,
    max(last_played) FILTER (isfinite(last_played)) AS last_played,
    coalesce(max(achievement_progress) FILTER (isfinite(achievement_progress)), 0)
        AS achievement_progress,
    coalesce(max(reviews_percent) FILTER (isfinite(reviews_percent)), 0) AS reviews_percent,
    coalesce(min(description), '') AS description,
    list_sort(list_distinct(flatten(list(p.normalized)))) AS platforms,
    list_sort(list_distinct(flatten(list(t.normalized)))) AS tags,
    max(personal_rating) FILTER (isfinite(personal_rating)) AS personal_rating
FROM games_data
LEFT JOIN sheet_lists p ON p.source = 'platforms' AND p.list_text = platforms
LEFT JOIN sheet_lists t ON t.source = 'tags' AND t.list_text = tags
WHERE igdb_id IS NOT NULL
GROUP BY ALL
