-- The responses that did not fail. `is_current` marks the newest of each request or record.
SELECT *, row_number() OVER (
        PARTITION BY source, request, CASE WHEN source LIKE 'raw_catalog%' THEN doc ->> 'id' END
        ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_current
FROM routed_responses
WHERE route != 'fail'
