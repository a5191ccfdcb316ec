SELECT igdb_id, count(*) AS rating_count, avg(personal_rating) AS mean_rating,
    max(rated_at) AS last_rated_at
FROM current_ratings
GROUP BY ALL
