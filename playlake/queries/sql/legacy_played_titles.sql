SELECT account_id, position, ps_np_title_id, playtime, legacy_playtime,
    count(*) FILTER (position > 250) OVER (PARTITION BY account_id) AS titles_lost
FROM played_elements
WHERE is_current
QUALIFY position <= 250
