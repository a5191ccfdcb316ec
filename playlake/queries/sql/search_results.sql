-- The games with an id in the current search answer for each console title.
SELECT title, search_rank::INT AS search_rank, (game ->> 'id')::BIGINT AS igdb_id,
    game ->> 'name' AS name
FROM (
    SELECT title, unnest(json_extract(doc, '$[*]')) AS game,
        generate_subscripts(json_extract(doc, '$[*]'), 1) AS search_rank
    FROM (SELECT DISTINCT title FROM played_titles)
    JOIN usable_responses ON search_text = translate(title, '®™', '')
    WHERE source = 'raw_title_searches' AND is_current)
WHERE igdb_id IS NOT NULL
