-- The score of every title and name that some query compares. The longest common subsequence is
-- the longest rising run among the name's positions of the title's characters (Hunt-Szymanski).
WITH pairs AS (
    SELECT title, name FROM search_results
    UNION SELECT title, name FROM titled_apps JOIN current_games USING (igdb_id)
    UNION SELECT title, name FROM word_search_results
    WHERE title IN (SELECT title FROM titled_apps WHERE igdb_id IS NULL
        UNION SELECT title FROM games_data WHERE igdb_id IS NULL)
), matches AS (
    SELECT *, flatten([
        [[j] FOR j IN range(length(name), 0, -1) IF name[j] = title[i]]
        FOR i IN range(1, length(title) + 1)]) AS positions
    FROM pairs WHERE title != '' AND name != ''
), runs AS (
    SELECT title, name, list_reduce([[]::BIGINT[]] || positions, lambda tails, p:
        [t FOR t IN tails IF t < p[1]] || p || [t FOR t IN tails IF t >= p[1]][2:]) AS tails
    FROM matches
)
SELECT title, name,
    round_even(100 * (2 * len(tails) / (length(title) + length(name))), 0)::INT AS score
FROM runs
