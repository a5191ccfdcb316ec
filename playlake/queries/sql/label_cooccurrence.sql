WITH counted AS (SELECT *, count(*) OVER (PARTITION BY label) AS games FROM game_labels)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS pair_count,
    a.games AS count_a, b.games AS count_b,
    count(*) * (SELECT count(DISTINCT igdb_id) FROM game_labels) / (a.games * b.games) AS lift
FROM counted a JOIN counted b ON a.igdb_id = b.igdb_id AND a.label < b.label
GROUP BY a.label, b.label, a.games, b.games
HAVING count(*) >= 5
