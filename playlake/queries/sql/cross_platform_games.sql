WITH pc AS (
    SELECT igdb_id, account_id, sum(playtime) AS minutes
    FROM owned_games JOIN app_resolution USING (steam_appid) GROUP BY ALL
), console AS (
    SELECT igdb_id, account_id, sum(playtime) AS minutes
    FROM played_elements JOIN title_resolution USING (title)
    WHERE is_current AND is_first AND ps_np_title_id IS NOT NULL GROUP BY ALL
)
SELECT igdb_id, name,
    count(*) FILTER (console.account_id IS NULL) AS pc_only,
    count(*) FILTER (pc.account_id IS NULL) AS console_only,
    count(*) FILTER (pc.account_id = console.account_id) AS both_platforms,
    coalesce(sum(pc.minutes), 0) / 60 AS pc_hours,
    coalesce(sum(console.minutes), 0) / 60 AS console_hours
FROM pc FULL JOIN console USING (igdb_id, account_id) LEFT JOIN current_games USING (igdb_id)
WHERE igdb_id IS NOT NULL
GROUP BY ALL
