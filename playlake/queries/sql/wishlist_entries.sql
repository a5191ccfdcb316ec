SELECT * FROM wishlist_elements
QUALIFY row_number() OVER (PARTITION BY account_id, steam_appid ORDER BY page) = 1
