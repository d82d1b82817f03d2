WITH returns AS (
    FROM coin_returns JOIN screened_coins USING (coin_id)
    WHERE day BETWEEN DATE '2021-03-01' AND DATE '2022-03-12'
),
paired AS (
    SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, a.r AS x, b.r AS y
    FROM returns a JOIN returns b USING (day)
)
SELECT coin_a, coin_b, count(x) AS n_days,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM screened_coins a(coin_a) JOIN screened_coins b(coin_b) ON coin_a > coin_b
LEFT JOIN paired USING (coin_a, coin_b)
GROUP BY ALL
