WITH answers AS (
    SELECT *, route = 'keep' AND (doc ->> '$.playerstats.success') = 'true'
        AND json_type(doc, '$.playerstats.achievements') = 'ARRAY' AS listed
    FROM usable_responses
    WHERE source = 'raw_achievements' AND is_current
), counts AS (
    SELECT response_id, sum(achieved)::BIGINT AS completed, count(*) AS total
    FROM achievement_elements GROUP BY response_id
)
SELECT account_id, steam_appid, route = 'skip' AS skipped,
    CASE WHEN listed THEN coalesce(completed, 0) END AS completed_achievements,
    CASE WHEN listed THEN coalesce(total, 0) END AS total_achievements,
    round_even(coalesce(completed, 0) / total * 100 * 10, 0) / 10 AS achievement_progress
FROM answers LEFT JOIN counts USING (response_id)
