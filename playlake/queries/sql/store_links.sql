SELECT link_id, igdb_id, url, steam_appid FROM link_records WHERE is_current AND is_store_link
