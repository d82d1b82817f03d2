WITH RECURSIVE returns AS (
    FROM profiled_returns
    WHERE coin_id IN (SELECT gecko_id FROM newest_protocols WHERE rank_mcap_cat <= 30)
),
links AS (
    SELECT a.coin_id, b.coin_id AS other FROM returns a JOIN returns b USING (day)
    GROUP BY ALL HAVING corr(a.r, b.r) >= 0.8
),
reached(coin_id, member) AS (
    SELECT coin_id, coin_id FROM returns
    UNION SELECT reached.coin_id, other FROM reached JOIN links ON links.coin_id = member
)
SELECT coin_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached GROUP BY coin_id
