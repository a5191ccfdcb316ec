SELECT old.* EXCLUDE (variant), old.igdb_id IS DISTINCT FROM today.igdb_id AS differs
FROM link_decisions old JOIN app_resolution today USING (steam_appid)
WHERE variant = 'substring'
