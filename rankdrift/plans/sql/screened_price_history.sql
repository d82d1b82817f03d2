WITH points AS (
    FROM winning_points JOIN screened_coins USING (coin_id)
    WHERE price_time BETWEEN TIMESTAMP '2021-03-01' AND TIMESTAMP '2022-03-12'
)
SELECT price_time, coin_id, price
FROM (SELECT DISTINCT price_time FROM points) CROSS JOIN (SELECT DISTINCT coin_id FROM points)
LEFT JOIN points USING (price_time, coin_id)
