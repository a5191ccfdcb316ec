WITH early AS (
    SELECT response_id FROM usable_responses WHERE source = 'raw_owned' AND landed_at < '2024-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY fetched_at DESC, response_id DESC) = 1
), old AS (
    SELECT account_id, steam_appid, title, minutes::DOUBLE AS playtime, last_played
    FROM library_elements JOIN early USING (response_id)
    WHERE is_first AND steam_appid IS NOT NULL
)
SELECT account_id, steam_appid,
    CASE WHEN old.account_id IS NULL THEN 'insert' WHEN new.account_id IS NULL THEN 'delete'
        WHEN old.title IS DISTINCT FROM new.title OR old.playtime IS DISTINCT FROM new.playtime
            OR old.last_played IS DISTINCT FROM new.last_played THEN 'update'
        ELSE 'same' END AS action,
    old.playtime AS old_playtime, new.playtime AS new_playtime
FROM old FULL JOIN owned_games new USING (account_id, steam_appid)
