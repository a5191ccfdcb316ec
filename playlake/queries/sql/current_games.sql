-- Each game's newest crawl, lists as lists.
SELECT * EXCLUDE (response_id, fetched_at, landed_at, is_current)
FROM catalog_records
WHERE is_current
