WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY steam_appid) AS owners FROM owned_games
), pairs AS (
    SELECT a.steam_appid, b.steam_appid AS other_appid, count(*) AS shared_owners,
        count(*) / (a.owners + b.owners - count(*)) AS jaccard
    FROM counted a JOIN counted b ON a.account_id = b.account_id AND a.steam_appid != b.steam_appid
    GROUP BY a.steam_appid, b.steam_appid, a.owners, b.owners
    HAVING count(*) >= 2
)
SELECT steam_appid,
    (row_number() OVER (PARTITION BY steam_appid ORDER BY jaccard DESC, other_appid))::INT AS rank,
    other_appid, shared_owners, jaccard
FROM pairs
QUALIFY rank <= 10
