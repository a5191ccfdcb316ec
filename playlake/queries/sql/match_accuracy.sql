-- Every automatic match, beside the game that most accounts entered for its id by hand.
WITH matched AS (
    SELECT 'store' AS platform, steam_appid::VARCHAR AS platform_id, '' AS title,
        igdb_id AS matched_id
    FROM app_resolution
    UNION
    SELECT 'console', ps_np_title_id, title, igdb_id
    FROM played_titles JOIN title_resolution USING (title)
    WHERE ps_np_title_id IS NOT NULL
), ballots AS (
    SELECT 'store' AS platform, steam_appid::VARCHAR AS platform_id, igdb_id, account_id
    FROM games_data
    UNION
    SELECT 'console', ps_np_title_id, igdb_id, account_id FROM games_data
), leaders AS (
    SELECT platform, platform_id, igdb_id, count(*) AS accounts
    FROM ballots
    WHERE igdb_id IS NOT NULL
    GROUP BY platform, platform_id, igdb_id
    QUALIFY rank() OVER (PARTITION BY platform, platform_id ORDER BY count(*) DESC) = 1
), counted AS (
    SELECT platform, platform_id, title, matched_id,
        CASE WHEN count(igdb_id) = 1 THEN min(igdb_id) END AS sheet_id,
        coalesce(max(accounts), 0) AS votes
    FROM matched LEFT JOIN leaders USING (platform, platform_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN votes = 0 THEN 'unlabelled' WHEN sheet_id IS NULL THEN 'disputed'
    WHEN matched_id IS NULL THEN 'missed' WHEN matched_id = sheet_id THEN 'agree'
    ELSE 'differ' END AS verdict
FROM counted
