SELECT * REPLACE (array_to_string(platforms, '|') AS platforms, array_to_string(tags, '|') AS tags)
FROM clean_sheets
