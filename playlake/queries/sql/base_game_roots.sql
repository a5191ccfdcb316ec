WITH RECURSIVE walks(igdb_id, path, parent) AS (
    SELECT igdb_id, [igdb_id], parent_game FROM current_games
    UNION ALL
    SELECT walks.igdb_id, list_append(path, up.igdb_id), up.parent_game
    FROM walks JOIN current_games up ON up.igdb_id = parent
    WHERE NOT list_contains(path, parent)
), ends AS (
    SELECT igdb_id, path, CASE WHEN parent IS NULL THEN 'rooted'
        WHEN list_contains(path, parent) THEN 'cycle' ELSE 'orphaned' END AS state
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY igdb_id)
)
SELECT igdb_id, state, path[-1] AS root_id, (len(path) - 1)::INT AS depth,
    count(*) OVER (PARTITION BY path[-1]) AS family_size
FROM ends WHERE state != 'cycle'
UNION ALL BY NAME
SELECT igdb_id, state FROM ends WHERE state = 'cycle'
