WITH links AS (
    SELECT steam_appid,
        CASE count(*) WHEN 1 THEN any_value(store_links.igdb_id) ELSE
            first(store_links.igdb_id ORDER BY coalesce(total_rating_count, 0) DESC,
                    coalesce(first_release_date, 1719792000), store_links.igdb_id)
                FILTER (games.igdb_id IS NOT NULL AND coalesce(category, 0) NOT IN (5, 6, 7))
        END AS by_link
    FROM store_links LEFT JOIN current_games games ON games.igdb_id = store_links.igdb_id
    GROUP BY steam_appid
), titles AS (
    SELECT title, first(igdb_id ORDER BY coalesce(score, 0) DESC, search_rank) AS by_title
    FROM word_search_results LEFT JOIN title_similarities USING (title, name)
    GROUP BY title
), resolved AS (
    SELECT account_id, coalesce(igdb_id, by_link, by_title) AS igdb_id,
        CASE WHEN games_data.igdb_id IS NOT NULL THEN 'sheet' WHEN by_link IS NOT NULL THEN 'link'
            WHEN by_title IS NOT NULL THEN 'title' ELSE 'none' END AS id_source,
        steam_appid, ps_np_title_id,
        [title, description, array_to_string(p.labels, '|'), array_to_string(t.labels, '|')] AS own
    FROM games_data
    LEFT JOIN links USING (steam_appid)
    LEFT JOIN titles USING (title)
    LEFT JOIN sheet_lists p ON p.source = 'platforms' AND p.list_text = platforms
    LEFT JOIN sheet_lists t ON t.source = 'tags' AND t.list_text = tags
), offers AS (
    SELECT igdb_id, [name, summary, array_to_string(platforms, '|'),
        array_to_string(nullif(flatten([genres, themes, keywords]), []), '|')] AS offer
    FROM current_games
)
SELECT * EXCLUDE (own, offer), coalesce(own[1], offer[1]) AS title,
    coalesce(own[2], offer[2]) AS description, coalesce(own[3], offer[3]) AS platforms,
    coalesce(own[4], offer[4]) AS tags,
    len([i FOR i IN range(1, 5) IF own[i] IS NULL AND offer[i] IS NOT NULL])::INT AS filled_count
FROM resolved LEFT JOIN offers USING (igdb_id)
