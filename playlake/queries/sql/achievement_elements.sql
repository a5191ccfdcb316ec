-- Every element of every kept and successful achievement response.
SELECT response_id, account_id, steam_appid, fetched_at, is_current,
    element ->> 'apiname' AS apiname,
    (element ->> 'achieved')::INT AS achieved,
    (element ->> 'unlocktime')::BIGINT AS unlocktime
FROM (
    SELECT * EXCLUDE (body, doc),
        unnest(json_extract(doc, '$.playerstats.achievements[*]')) AS element
    FROM usable_responses
    WHERE source = 'raw_achievements' AND route = 'keep'
        AND (doc ->> '$.playerstats.success') = 'true')
