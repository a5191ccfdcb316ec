WITH pc AS (
    SELECT account_id, count(*) AS apps, count(*) FILTER (playtime = 0) AS unplayed,
        sum(playtime) AS minutes, avg(achievement_progress) AS mean_progress,
        count(*) FILTER (total_achievements > 0 AND completed_achievements = total_achievements)
            AS perfect
    FROM owned_games LEFT JOIN achievement_totals USING (account_id, steam_appid)
    GROUP BY ALL
), wished AS (
    SELECT account_id, count(*) AS apps FROM wishlist_entries GROUP BY ALL
), console AS (
    SELECT account_id, count(ps_np_title_id) AS titles, sum(completed_trophies) AS trophies,
        sum(playtime) FILTER (ps_np_title_id IS NOT NULL) AS minutes
    FROM (SELECT account_id, ps_np_title_id, max(playtime) AS playtime
        FROM played_titles GROUP BY ALL)
    LEFT JOIN trophy_totals USING (account_id, ps_np_title_id)
    GROUP BY ALL
)
SELECT account_id, coalesce(pc.apps, 0) AS owned_count, coalesce(unplayed, 0) AS unplayed_count,
    coalesce(pc.minutes, 0) / 60 AS pc_hours, coalesce(wished.apps, 0) AS wished_count,
    coalesce(titles, 0) AS console_count, coalesce(console.minutes, 0) / 60 AS console_hours,
    coalesce(trophies, 0)::BIGINT AS trophies_earned, coalesce(perfect, 0) AS perfect_count,
    mean_progress
FROM pc FULL JOIN wished USING (account_id) FULL JOIN console USING (account_id)
