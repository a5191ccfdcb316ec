SELECT title, search_rank, igdb_id, name, coalesce(score, 0) AS score
FROM search_results LEFT JOIN title_similarities USING (title, name)
