SELECT * EXCLUDE (name) FROM word_search_results WHERE title IN (SELECT title FROM played_titles)
