WITH snapshots AS (
    SELECT account_id, fetched_at, max(response_id) AS response_id
    FROM usable_responses WHERE source = 'raw_owned' GROUP BY ALL
), app_games AS (
    SELECT steam_appid, CASE WHEN count(*) = 1 THEN any_value(igdb_id) ELSE
        first(igdb_id ORDER BY coalesce(total_rating_count, 0) DESC,
                coalesce(first_release_date, 1719792000), igdb_id)
            FILTER (current_games.igdb_id IS NOT NULL AND coalesce(category, 0) NOT IN (5, 6, 7))
        END AS igdb_id
    FROM store_links LEFT JOIN current_games USING (igdb_id)
    GROUP BY steam_appid
), sums AS (
    SELECT response_id, account_id, is_current, igdb_id, sum(minutes)::BIGINT AS minutes
    FROM library_elements JOIN app_games USING (steam_appid) WHERE is_first GROUP BY ALL
)
SELECT r.account_id, r.igdb_id, personal_rating, s.fetched_at AS snapshot_at,
    earlier.minutes AS minutes_then, latest.minutes AS minutes_now
FROM current_ratings r
ASOF LEFT JOIN snapshots s ON s.account_id = r.account_id AND s.fetched_at <= r.rated_at
LEFT JOIN sums earlier ON earlier.response_id = s.response_id AND earlier.igdb_id = r.igdb_id
LEFT JOIN (SELECT * FROM sums WHERE is_current) latest
    ON latest.account_id = r.account_id AND latest.igdb_id = r.igdb_id
