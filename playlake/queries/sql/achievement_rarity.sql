SELECT steam_appid, apiname, count(DISTINCT account_id) AS players,
    count(DISTINCT account_id) FILTER (achieved = 1) AS achievers,
    achievers / players AS unlock_share,
    min(unlocktime) FILTER (achieved = 1 AND unlocktime > 0) AS first_unlock
FROM achievement_elements
WHERE is_current AND apiname IS NOT NULL
GROUP BY steam_appid, apiname
