WITH counted AS (
    SELECT igdb_id, fetched_at, name, category, rating, total_rating_count,
        json_array(name, category, rating, total_rating_count) AS tracked
    FROM catalog_records
    QUALIFY row_number() OVER (PARTITION BY igdb_id, fetched_at ORDER BY response_id DESC) = 1
), compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY igdb_id ORDER BY fetched_at)
        AS starts
    FROM counted
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY igdb_id ORDER BY fetched_at))::INT AS version
    FROM compared
)
SELECT igdb_id, version, name, category, rating, total_rating_count, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY igdb_id ORDER BY version) AS valid_to,
    count(*) AS response_count
FROM numbered
GROUP BY igdb_id, version, name, category, rating, total_rating_count
