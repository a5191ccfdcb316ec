WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY igdb_id) AS size FROM game_labels QUALIFY size >= 5
)
SELECT a.igdb_id AS igdb_id_a, b.igdb_id AS igdb_id_b, count(*)::INT AS shared_labels,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.label = b.label AND a.igdb_id < b.igdb_id
GROUP BY a.igdb_id, b.igdb_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
