SELECT account_id, igdb_id, title, personal_rating, len(ids) AS copies,
    array_to_string(ids[2:], '|') AS dropped_ids
FROM distinct_sheets
