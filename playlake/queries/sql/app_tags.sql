-- Each app's distinct normalized tags.
SELECT DISTINCT steam_appid, translate(lower(tag), '/()'',<>:[]', ' ') AS tag
FROM (SELECT steam_appid, unnest(tags) AS tag FROM page_contents WHERE is_current)
