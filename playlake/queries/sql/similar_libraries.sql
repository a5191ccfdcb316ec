WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS size FROM owned_games QUALIFY size >= 5
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*)::INT AS shared_apps,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.steam_appid = b.steam_appid AND a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
