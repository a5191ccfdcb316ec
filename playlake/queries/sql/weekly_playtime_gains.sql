WITH snapshots AS (
    SELECT max(response_id) AS response_id FROM usable_responses WHERE source = 'raw_owned'
    GROUP BY account_id, fetched_at
), steps AS (
    SELECT account_id, steam_appid, date_trunc('week', fetched_at)::DATE AS week_start,
        minutes - lag(minutes) OVER (PARTITION BY account_id, steam_appid ORDER BY fetched_at)
            AS step
    FROM library_elements JOIN snapshots USING (response_id)
    WHERE is_first AND steam_appid IS NOT NULL AND minutes IS NOT NULL
)
SELECT week_start, steam_appid, sum(greatest(step, 0))::BIGINT AS minutes_gained,
    count(DISTINCT account_id) FILTER (step > 0) AS players, count(*) FILTER (step < 0) AS resets
FROM steps
WHERE step != 0
GROUP BY ALL
