WITH differences AS (
    SELECT table_name, account_id, count_if(sign = 1) AS copies, sum(sign) AS gained
    FROM (SELECT *, -1 AS sign FROM earlier_stored_rows UNION ALL SELECT *, 1 FROM stored_rows)
    GROUP BY table_name, account_id, content
)
SELECT table_name, account_id, sum(copies)::BIGINT AS row_count,
    sum(greatest(gained, 0))::BIGINT AS rows_added,
    sum(greatest(-gained, 0))::BIGINT AS rows_removed
FROM differences
GROUP BY ALL
