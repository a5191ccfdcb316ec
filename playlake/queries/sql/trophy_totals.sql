SELECT * EXCLUDE (response_id, fetched_at, is_current) FROM trophy_answers WHERE is_current
