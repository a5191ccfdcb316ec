-- One row per de-duplicated game and label.
SELECT account_id, igdb_id, personal_rating, 'platforms' AS source, unnest(platforms) AS label
FROM distinct_sheets
UNION ALL
SELECT account_id, igdb_id, personal_rating, 'tags', unnest(tags) FROM distinct_sheets
