SELECT account_id, position, ps_np_title_id, title, console, playtime, first_played, last_played,
    array_to_string(genres, '|') AS genres
FROM played_elements
WHERE is_current
