WITH listings AS (
    SELECT category_id, make_timestamp(epoch_us(fetched_at)) AS listed_at,
        count(DISTINCT id) AS coins
    FROM coin_markets GROUP BY category_id, fetched_at
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY category_id)
)
SELECT category_id, name, max(number) FILTER (path = '$.market_cap') AS market_cap,
    max(number) FILTER (path = '$.volume_24h') AS volume_24h,
    max(instant) FILTER (path = '$.updated_at') AS updated_at,
    listed_at, coalesce(coins, 0) AS listed_coins
FROM coin_categories LEFT JOIN listings USING (category_id)
LEFT JOIN (FROM nodes WHERE feed LIKE 'details of %') ON feed = 'details of ' || category_id
GROUP BY ALL
