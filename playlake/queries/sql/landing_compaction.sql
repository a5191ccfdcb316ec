SELECT landed_at::DATE AS landed_day,
    sum(deliveries)::BIGINT AS row_count,
    sum(deliveries - 1)::BIGINT AS redelivered,
    count(*) FILTER (route = 'fail') AS failed,
    count(*) FILTER (NOT is_current) AS superseded,
    count(*) FILTER (is_current) AS retained,
    coalesce(sum(strlen(body)) FILTER (is_current), 0)::BIGINT AS retained_bytes
FROM routed_responses
LEFT JOIN (SELECT source, response_id, is_current FROM usable_responses) USING (source, response_id)
WHERE source = 'raw_achievements'
GROUP BY ALL
