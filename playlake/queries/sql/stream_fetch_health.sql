SELECT source, fetched_at::DATE AS fetch_day, count(*) AS responses,
    count(*) FILTER (route = 'fail') AS failed,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
    responses >= 10 AND failed > responses / 5 AS outage
FROM routed_responses
WHERE source IN ('raw_achievements', 'raw_store_pages', 'raw_trophies')
GROUP BY source, fetch_day
