SELECT title, igdb_id, name, score, count(igdb_id) OVER (PARTITION BY title) AS candidate_count
FROM (SELECT DISTINCT title FROM played_titles WHERE title IS NOT NULL)
LEFT JOIN title_scores USING (title)
QUALIFY row_number() OVER (PARTITION BY title ORDER BY score DESC, search_rank) = 1
