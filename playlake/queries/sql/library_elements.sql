-- Every element of every usable library. `is_first` marks an app's first element in its response.
WITH elements AS (
    SELECT response_id, account_id, fetched_at, is_current,
        unnest(games) AS game, generate_subscripts(games, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.response.games[*]') AS games
        FROM usable_responses WHERE source = 'raw_owned')
)
SELECT response_id, account_id, fetched_at, is_current,
    (game ->> 'appid')::BIGINT AS steam_appid,
    game ->> 'name' AS title,
    (game ->> 'playtime_forever')::BIGINT AS minutes,
    (game ->> 'rtime_last_played')::BIGINT AS last_played,
    place = min(place) OVER (PARTITION BY response_id, game ->> 'appid') AS is_first
FROM elements
