-- Every game of every usable console response. `is_first` marks a title id's first listing.
WITH elements AS (
    SELECT response_id, account_id, fetched_at, is_current,
        unnest(titles) AS game, generate_subscripts(titles, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.titles[*]') AS titles
        FROM usable_responses WHERE source = 'raw_played')
), games AS (
    SELECT *,
        '^PT(?:(\d+(?:\.\d+)?)H)?(?:(\d+(?:\.\d+)?)M)?(?:(\d+(?:\.\d+)?)S)?$' AS form,
        CASE WHEN regexp_matches(game ->> 'playDuration', form) THEN [
            ('0' || regexp_extract(game ->> 'playDuration', form, 1))::DOUBLE,
            ('0' || regexp_extract(game ->> 'playDuration', form, 2))::DOUBLE,
            ('0' || regexp_extract(game ->> 'playDuration', form, 3))::DOUBLE] END AS units,
        [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
            THEN epoch_us(try_cast(t AS TIMESTAMP)) / 1e6 END
            FOR t IN [game ->> 'firstPlayedDateTime', game ->> 'lastPlayedDateTime']] AS times
    FROM elements
    WHERE (game ->> 'category') IN ('ps4_game', 'ps5_native_game')
)
SELECT response_id, account_id, fetched_at, is_current,
    place = min(place) OVER (PARTITION BY response_id, game ->> 'titleId') AS is_first,
    (row_number() OVER (PARTITION BY response_id ORDER BY place))::INT AS position,
    game ->> 'titleId' AS ps_np_title_id,
    game ->> 'name' AS title,
    game ->> 'category' AS console,
    round_even((units[1] + units[2] / 60 + units[3] / 3600) * 60 * 10, 0) / 10 AS playtime,
    round_even((units[1] + units[2] / 60 + units[3] / 360) * 60 * 10, 0) / 10 AS legacy_playtime,
    times[1] AS first_played,
    times[2] AS last_played,
    (game -> '$.concept.genres')::VARCHAR[] AS genres
FROM games
