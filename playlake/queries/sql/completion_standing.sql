SELECT account_id, steam_appid, achievement_progress, count(*) OVER app AS players,
    rank() OVER (app ORDER BY achievement_progress DESC) AS standing,
    (rank() OVER (app ORDER BY achievement_progress) - 1) / count(*) OVER app AS share_behind
FROM achievement_totals
WHERE achievement_progress IS NOT NULL
WINDOW app AS (PARTITION BY steam_appid)
