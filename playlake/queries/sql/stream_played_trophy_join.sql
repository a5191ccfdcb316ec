SELECT p.response_id AS played_response_id, t.response_id AS trophy_response_id,
    account_id, ps_np_title_id, playtime, completed_trophies, trophy_weighted_progress
FROM played_elements p JOIN trophy_answers t USING (account_id, ps_np_title_id)
WHERE is_first AND t.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 60 MINUTE
