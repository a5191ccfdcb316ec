WITH paused AS (
    SELECT *, unlocktime - lag(unlocktime) OVER (PARTITION BY account_id ORDER BY unlocktime) AS pause
    FROM unlock_events
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 1800) OVER (PARTITION BY account_id ORDER BY unlocktime)
        AS session
    FROM paused
)
SELECT account_id, min(unlocktime) AS session_start, max(unlocktime) AS session_end,
    count(*) AS unlocks, count(DISTINCT steam_appid) AS apps
FROM numbered
GROUP BY account_id, session
