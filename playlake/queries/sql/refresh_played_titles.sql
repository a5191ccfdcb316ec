SELECT account_id, ps_np_title_id, ps_np_comm_id, title, console, playtime,
    trophy_weighted_progress, completed_trophies, total_trophies, first_played, last_played, genres
FROM loaded_console_rows LEFT JOIN trophy_totals USING (account_id, ps_np_title_id)
