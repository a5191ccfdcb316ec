SELECT steam_appid, short_description, array_to_string(tags, '|') AS tags,
    len(tags)::INT AS tag_count
FROM page_contents
WHERE is_current
