SELECT * EXCLUDE (category, parent_game, total_rating_count)
FROM catalog_games
WHERE igdb_id IN (SELECT igdb_id FROM refresh_id_mapping)
