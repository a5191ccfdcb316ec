WITH active AS (
    SELECT account_id, igdb_id, list(feature_index ORDER BY feature_index) AS indices
    FROM sheet_labels JOIN label_vocabulary USING (source, label)
    GROUP BY ALL
)
SELECT account_id, igdb_id, playtime_hours, achievement_progress, reviews_percent,
    coalesce(array_to_string(indices, '|'), '') AS active_indices,
    coalesce(len(indices), 0)::INT AS active_count,
    (SELECT count(*) FROM label_vocabulary)::INT AS indicator_count,
    personal_rating
FROM distinct_sheets LEFT JOIN active USING (account_id, igdb_id)
