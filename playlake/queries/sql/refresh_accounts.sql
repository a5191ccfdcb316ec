WITH heard_from AS (
    SELECT account_id
    FROM (SELECT account_id, landed_at FROM raw_owned
        UNION ALL SELECT account_id, landed_at FROM raw_wishlist
        UNION ALL SELECT account_id, landed_at FROM raw_achievements
        UNION ALL SELECT account_id, landed_at FROM raw_played
        UNION ALL SELECT account_id, landed_at FROM raw_trophies)
    WHERE epoch(landed_at) >= (SELECT instant FROM last_full_refresh)
), redone AS (
    SELECT * FROM stored_rows SEMI JOIN heard_from USING (account_id)
), untouched AS (
    SELECT * FROM earlier_stored_rows ANTI JOIN heard_from USING (account_id)
    WHERE table_name != 'igdb_data'
), signed AS (
    SELECT *, -1 AS sign FROM earlier_stored_rows
    UNION ALL SELECT *, 1 FROM redone
    UNION ALL SELECT *, 1 FROM untouched
    UNION ALL SELECT *, 1 FROM stored_rows SEMI JOIN redone USING (igdb_id)
        WHERE table_name = 'igdb_data'
    UNION ALL SELECT *, 1 FROM earlier_stored_rows
        SEMI JOIN untouched USING (igdb_id) ANTI JOIN redone USING (igdb_id)
        WHERE table_name = 'igdb_data'
), differences AS (
    SELECT table_name, account_id, count_if(sign = 1) AS copies, sum(sign) AS gained
    FROM signed
    GROUP BY table_name, account_id, content
)
SELECT table_name, account_id, sum(copies)::BIGINT AS row_count,
    sum(greatest(gained, 0))::BIGINT AS rows_added,
    sum(greatest(-gained, 0))::BIGINT AS rows_removed
FROM differences
GROUP BY ALL
