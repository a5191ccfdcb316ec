-- Every entry of the wishlist pages that are read.
SELECT account_id, id::BIGINT AS steam_appid, doc ->> ('$."' || id || '".name') AS title,
    page, complete
FROM (
    SELECT account_id, page, complete, doc, unnest(json_keys(doc)) AS id
    FROM usable_responses JOIN wishlist_stops USING (account_id)
    WHERE source = 'raw_wishlist' AND is_current AND page >= 0 AND page < stop_page)
