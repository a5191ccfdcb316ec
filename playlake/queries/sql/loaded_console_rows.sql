-- The played titles that a refresh loads.
SELECT * FROM played_titles
WHERE account_id NOT IN (
    SELECT account_id FROM load_violations WHERE table_name = 'ps_played_titles')
