-- Every usable crawl of a link, typed.
SELECT response_id, fetched_at, landed_at, is_current,
    (doc ->> 'id')::BIGINT AS link_id,
    (doc ->> 'game')::BIGINT AS igdb_id,
    doc ->> 'url' AS url,
    CASE WHEN length(regexp_extract(url, '/app/(\d+)', 1)) BETWEEN 1 AND 18
        THEN regexp_extract(url, '/app/(\d+)', 1)::BIGINT END AS steam_appid,
    (doc ->> 'category') = '13' AND igdb_id IS NOT NULL AND url IS NOT NULL AS is_store_link
FROM usable_responses
WHERE source = 'raw_catalog_links'
