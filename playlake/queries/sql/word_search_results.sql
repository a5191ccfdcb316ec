-- The word search of the catalog, for console titles and those of unresolved apps and sheet rows.
WITH titles AS (
    SELECT title FROM played_titles UNION SELECT title FROM titled_apps WHERE igdb_id IS NULL
    UNION SELECT title FROM games_data WHERE igdb_id IS NULL
), postings AS (
    SELECT DISTINCT igdb_id, name, unnest(regexp_extract_all(lower(name), '[\pL\pN]+')) AS token
    FROM current_games
), title_tokens AS (
    SELECT DISTINCT title,
        unnest(regexp_extract_all(lower(translate(title, '®™', '')), '[\pL\pN]+')) AS token
    FROM titles
), search_tokens AS (
    SELECT title, token
    FROM title_tokens
    JOIN (SELECT token, count(*) AS frequency FROM postings GROUP BY token) USING (token)
    QUALIFY frequency <= 50 OR row_number() OVER (PARTITION BY title ORDER BY frequency, token) = 1
)
SELECT title,
    (row_number() OVER (PARTITION BY title
        ORDER BY name != translate(title, '®™', ''), count(*) DESC, igdb_id))::INT AS search_rank,
    igdb_id, name, count(*)::INT AS shared_tokens
FROM search_tokens JOIN postings USING (token)
GROUP BY title, igdb_id, name
QUALIFY search_rank <= 500
