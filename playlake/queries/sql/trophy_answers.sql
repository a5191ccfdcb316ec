-- The first trophy set of every usable trophy response.
SELECT response_id, fetched_at, is_current, account_id, ps_np_title_id,
    t ->> 'npCommunicationId' AS ps_np_comm_id,
    (t ->> 'progress')::DOUBLE AS trophy_weighted_progress,
    (t ->> '$.earnedTrophies.bronze')::BIGINT + (t ->> '$.earnedTrophies.silver')::BIGINT
        + (t ->> '$.earnedTrophies.gold')::BIGINT + (t ->> '$.earnedTrophies.platinum')::BIGINT
        AS completed_trophies,
    (t ->> '$.definedTrophies.bronze')::BIGINT + (t ->> '$.definedTrophies.silver')::BIGINT
        + (t ->> '$.definedTrophies.gold')::BIGINT + (t ->> '$.definedTrophies.platinum')::BIGINT
        AS total_trophies
FROM (SELECT *, doc -> '$.titles[0].trophyTitles[0]' AS t
    FROM usable_responses WHERE source = 'raw_trophies')
