SELECT 'no_igdb_id' AS problem, account_id, igdb_id, title, platforms, tags
FROM games_data WHERE igdb_id IS NULL
UNION ALL
SELECT 'malformed_platforms', account_id, igdb_id, title, platforms, tags
FROM games_data WHERE platforms IN (SELECT list_text FROM sheet_lists WHERE state = 'malformed')
UNION ALL
SELECT 'malformed_tags', account_id, igdb_id, title, platforms, tags
FROM games_data WHERE tags IN (SELECT list_text FROM sheet_lists WHERE state = 'malformed')
