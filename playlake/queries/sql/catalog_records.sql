-- Every usable crawl of a game, typed.
SELECT response_id, fetched_at, landed_at, is_current,
    (doc ->> 'id')::BIGINT AS igdb_id,
    doc ->> 'name' AS name,
    (doc ->> 'category')::INT AS category,
    (doc ->> 'parent_game')::BIGINT AS parent_game,
    (doc ->> 'first_release_date')::BIGINT AS first_release_date,
    nullif([n FOR n IN (doc ->> '$.platforms[*].name') IF n IS NOT NULL], []) AS platforms,
    (doc ->> 'rating')::DOUBLE AS rating,
    (doc ->> 'rating_count')::BIGINT AS rating_count,
    (doc ->> 'aggregated_rating')::DOUBLE AS critics_rating,
    (doc ->> 'aggregated_rating_count')::BIGINT AS critics_rating_count,
    (doc ->> 'total_rating_count')::BIGINT AS total_rating_count,
    doc ->> 'summary' AS summary,
    doc ->> 'storyline' AS storyline,
    nullif([n FOR n IN (doc ->> '$.genres[*].name') IF n IS NOT NULL], []) AS genres,
    nullif([n FOR n IN (doc ->> '$.themes[*].name') IF n IS NOT NULL], []) AS themes,
    nullif([n FOR n IN (doc ->> '$.keywords[*].name') IF n IS NOT NULL], []) AS keywords
FROM usable_responses
WHERE source = 'raw_catalog_games'
