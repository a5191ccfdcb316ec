SELECT account_id, igdb_id, personal_rating, make_timestamp(epoch_us(rated_at)) AS rated_at,
    count(DISTINCT rating_id) OVER pair AS entry_count
FROM ratings
WINDOW pair AS (PARTITION BY account_id, igdb_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, rating_id DESC) = 1
    AND isfinite(personal_rating)
