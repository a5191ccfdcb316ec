SELECT account_id, steam_appid, apiname, min(unlocktime) FILTER (unlocktime > 0) AS unlocktime,
    min(fetched_at) AS first_seen_at
FROM achievement_elements
WHERE achieved = 1 AND apiname IS NOT NULL
GROUP BY ALL
