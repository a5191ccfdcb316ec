-- The cleaned games that stay after de-duplication, with the ids of their whole group.
SELECT * EXCLUDE (igdb_id), min(igdb_id) AS igdb_id, list(igdb_id ORDER BY igdb_id) AS ids
FROM clean_sheets
GROUP BY ALL
