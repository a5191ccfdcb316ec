-- Every row of the five tables and of the violations, with all its values as one text.
SELECT 'steam_library' AS table_name, account_id, NULL::BIGINT AS igdb_id,
    to_json(whole) AS content
FROM refresh_library AS whole
UNION ALL SELECT 'steam_wishlist', account_id, NULL, to_json(whole) FROM refresh_wishlist AS whole
UNION ALL SELECT 'ps_played_titles', account_id, NULL, to_json(whole)
    FROM refresh_played_titles AS whole
UNION ALL SELECT 'id_mapping', account_id, igdb_id, to_json(whole) FROM refresh_id_mapping AS whole
UNION ALL SELECT 'violations', account_id, NULL, to_json(whole) FROM load_violations AS whole
UNION ALL SELECT 'igdb_data', NULL, igdb_id, to_json(whole) FROM refresh_catalog_data AS whole
