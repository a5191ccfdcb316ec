-- The page at which reading stops for each account that has any wishlist response.
WITH pages AS (
    SELECT account_id, page, len(json_keys(doc)) > 0 AS filled
    FROM usable_responses WHERE source = 'raw_wishlist' AND is_current AND page >= 0
), unbroken AS (
    SELECT account_id, page FROM pages WHERE filled
    QUALIFY page = row_number() OVER (PARTITION BY account_id ORDER BY page) - 1
), stops AS (
    SELECT account_id, count(page) AS page
    FROM (SELECT DISTINCT account_id FROM raw_wishlist) LEFT JOIN unbroken USING (account_id)
    GROUP BY account_id
)
SELECT account_id, page AS stop_page, filled IS NOT NULL AS complete
FROM stops LEFT JOIN pages USING (account_id, page)
