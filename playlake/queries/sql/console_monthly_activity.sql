WITH spans AS (
    SELECT account_id, console,
        date_trunc('month', make_timestamp((first_played * 1e6)::BIGINT)) AS opening,
        date_trunc('month', make_timestamp((last_played * 1e6)::BIGINT)) AS closing
    FROM played_elements
    WHERE is_current AND is_first AND ps_np_title_id IS NOT NULL AND first_played <= last_played
)
SELECT month::DATE AS month_start, console, count(*) AS titles_in_play,
    count(DISTINCT account_id) AS accounts,
    count(*) FILTER (month = opening) AS started, count(*) FILTER (month = closing) AS ended
FROM (SELECT *, unnest(generate_series(opening, closing, INTERVAL 1 MONTH)) AS month FROM spans)
GROUP BY ALL
