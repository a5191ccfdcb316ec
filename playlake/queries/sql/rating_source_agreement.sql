WITH scores AS (
    SELECT genres, player, unnest(['users', 'critics']) AS source,
        unnest([rating, critics_rating]) AS score
    FROM current_games
    JOIN (SELECT igdb_id, 10 * avg(personal_rating) AS player FROM current_ratings GROUP BY ALL)
    USING (igdb_id)
)
SELECT genre, source, count(*) AS game_count, avg(player) AS mean_player_score,
    avg(score) AS mean_source_score, avg(abs(player - score)) AS mean_abs_gap,
    CASE WHEN count(*) >= 3 AND count(DISTINCT player) > 1 AND count(DISTINCT score) > 1
        THEN corr(player, score) END AS correlation
FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM scores WHERE score IS NOT NULL)
GROUP BY ALL
