-- Every distinct list text of the sheets, decoded and normalized.
WITH texts AS (
    SELECT source, list_text, count(*) AS row_count
    FROM (SELECT unnest(['platforms', 'tags']) AS source, unnest([platforms, tags]) AS list_text
        FROM games_data)
    WHERE list_text IS NOT NULL
    GROUP BY ALL
), grammar AS (
    SELECT $$\\(?:[\\'"nrt]|x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|U[[:xdigit:]]{8})$$ AS escaped,
        replace($$(?:'(?:[^'\\]|E)*'|"(?:[^"\\]|E)*")$$, 'E', escaped) AS quoted,
        replace('\s*\[\s*(?:Q\s*(?:,\s*Q\s*)*)?\]\s*', 'Q', quoted) AS listed
), decoded AS (
    SELECT texts.*,
        CASE WHEN regexp_full_match(list_text, listed) THEN 'list'
            WHEN list_text = 'None' THEN 'none' ELSE 'malformed' END AS state,
        CASE WHEN state = 'list' THEN [
            array_to_string([
                CASE WHEN piece[1] != '\' THEN piece
                    WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
                    ELSE translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9)) END
                FOR piece IN regexp_extract_all(item[2:-2], '[^\\]+|\\(?:x..|u.{4}|U.{8}|.)')], '')
            FOR item IN regexp_extract_all(list_text, quoted)] END AS labels
    FROM texts, grammar
)
SELECT *, list_sort(list_distinct(
        [translate(lower(label), '/()'',<>:[]', ' ') FOR label IN coalesce(labels, [])]))
    AS normalized
FROM decoded
