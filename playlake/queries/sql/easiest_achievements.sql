WITH locked AS (
    SELECT account_id, steam_appid, apiname
    FROM achievement_elements
    WHERE is_current AND apiname IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (achieved = 1) = 0
)
SELECT account_id,
    (row_number() OVER (PARTITION BY account_id
        ORDER BY unlock_share DESC, steam_appid, apiname))::INT AS rank,
    steam_appid, apiname, players, unlock_share
FROM locked JOIN achievement_rarity USING (steam_appid, apiname)
WHERE achievers > 0
QUALIFY rank <= 10
