WITH points AS (
    SELECT coin_id, price_time, price FROM winning_points
    WHERE price_time BETWEEN TIMESTAMP '2021-03-01' AND TIMESTAMP '2022-03-12'
),
own AS (FROM points WHERE coin_id <> 'bitcoin'),
spans AS (SELECT coin_id, min(price_time) AS since, max(price_time) AS until FROM own GROUP BY ALL),
alongside AS (
    SELECT s.coin_id, price_time, price AS benchmark_price
    FROM spans s JOIN points b ON b.coin_id = 'bitcoin' AND price_time BETWEEN since AND until
)
FROM own FULL JOIN alongside USING (coin_id, price_time)
