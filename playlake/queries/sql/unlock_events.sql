-- Each dated unlock once.
SELECT DISTINCT account_id, steam_appid, apiname, unlocktime
FROM achievement_elements
WHERE achieved = 1 AND apiname IS NOT NULL AND unlocktime > 0
