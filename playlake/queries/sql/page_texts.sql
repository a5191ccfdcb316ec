-- The decoded texts directly inside the three kinds of store-page elements, in page order.
-- Patterns stand in for a parser: these elements are closed and their children are not nested.
WITH pages AS (
    SELECT response_id,
        regexp_replace(body, '(?is)<!--.*?-->|<script.*?</script>', '<br>', 'g') AS html
    FROM usable_responses WHERE source = 'raw_store_pages'
), parts(part, tag, class) AS (
    VALUES ('reviews', 'span', 'nonresponsive_hidden responsive_reviewdesc'),
        ('description', 'div', 'game_description_snippet'),
        ('tags', 'a', 'app_tag')
), found AS (
    SELECT response_id, part, flatten([
        regexp_split_to_array(inside, '<[a-zA-Z]+>[^<]*</[a-zA-Z]+>|<[a-zA-Z][^>]*>')
        FOR inside IN regexp_extract_all(html, format(
            '(?s)<(?i:{0}) [^>]*?(?i:class)=["'']{1}["''][^>]*>(.*?)</(?i:{0})>', tag, class), 1)
    ]) AS texts
    FROM pages, parts
)
SELECT response_id, part, [
    array_to_string([
        CASE
            WHEN piece LIKE '&#x%;' THEN chr(('0' || piece[3:-2])::INT)
            WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INT)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160)
            }[piece], piece)
        END FOR piece IN regexp_extract_all(text, '&#?\w+;|&|[^&]+')], '')
    FOR text IN texts IF text != ''] AS texts
FROM found
