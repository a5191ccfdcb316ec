WITH ends AS (
    SELECT steam_appid, count(*) AS page_count,
        first(page ORDER BY fetched_at, response_id) AS old,
        last(page ORDER BY fetched_at, response_id) AS new
    FROM page_contents page
    GROUP BY ALL
)
SELECT steam_appid, page_count, old.all_reviews_percent AS first_percent,
    new.all_reviews_percent AS latest_percent,
    new.all_reviews_count - old.all_reviews_count AS reviews_gained,
    array_to_string(list_sort(list_distinct([t FOR t IN new.tags IF t NOT IN old.tags])), '|')
        AS tags_added,
    array_to_string(list_sort(list_distinct([t FOR t IN old.tags IF t NOT IN new.tags])), '|')
        AS tags_removed
FROM ends
WHERE page_count >= 2
