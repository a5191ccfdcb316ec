SELECT 'steam_library' AS table_name, count(*) AS row_count,
    count(DISTINCT account_id) AS account_count
FROM refresh_library
UNION ALL SELECT 'steam_wishlist', count(*), count(DISTINCT account_id) FROM refresh_wishlist
UNION ALL SELECT 'ps_played_titles', count(*), count(DISTINCT account_id) FROM refresh_played_titles
UNION ALL SELECT 'id_mapping', count(*), count(DISTINCT account_id) FROM refresh_id_mapping
UNION ALL SELECT 'igdb_data', count(*), NULL FROM refresh_catalog_data
UNION ALL SELECT 'rejects', count(*), NULL FROM response_routing WHERE route = 'fail'
UNION ALL SELECT 'violations', count(*), count(DISTINCT account_id) FROM load_violations
