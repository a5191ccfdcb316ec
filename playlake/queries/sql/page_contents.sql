-- Review figures, description and tags of every usable store page.
WITH stripped AS (
    SELECT response_id, part,
        [regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR text IN texts] AS texts
    FROM page_texts
), reviews AS (
    SELECT response_id,
        [[try_cast(token AS BIGINT)
            FOR token IN regexp_split_to_array(translate(text, ',%', ''), '[\s\pZ]+')
            IF regexp_full_match(token, '[0-9]+')] FOR text IN texts IF contains(text, '%')]
            AS numbers,
        coalesce(numbers[1], [0, 0]) AS recent,
        coalesce(numbers[2], numbers[1], [0, 0]) AS overall
    FROM stripped WHERE part = 'reviews'
)
SELECT response_id, fetched_at, is_current, steam_appid,
    recent[1]::DOUBLE AS recent_reviews_percent, recent[2] AS recent_reviews_count,
    overall[1]::DOUBLE AS all_reviews_percent, overall[2] AS all_reviews_count,
    translate(coalesce(blurbs.texts[1], ''), chr(13) || chr(10), '') AS short_description,
    anchors.texts AS tags
FROM usable_responses
JOIN reviews USING (response_id)
JOIN (SELECT * FROM stripped WHERE part = 'description') blurbs USING (response_id)
JOIN (SELECT * FROM stripped WHERE part = 'tags') anchors USING (response_id)
WHERE source = 'raw_store_pages'
