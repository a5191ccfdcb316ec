SELECT ps_np_title_id, igdb_id, min(title) AS title, count(DISTINCT account_id) AS account_count,
    row_number() OVER (PARTITION BY ps_np_title_id ORDER BY count(DISTINCT account_id) DESC, igdb_id)
        = 1 AS majority
FROM played_titles JOIN title_resolution USING (title)
WHERE ps_np_title_id IS NOT NULL AND igdb_id IS NOT NULL
GROUP BY ps_np_title_id, igdb_id
QUALIFY count(*) OVER (PARTITION BY ps_np_title_id) > 1
