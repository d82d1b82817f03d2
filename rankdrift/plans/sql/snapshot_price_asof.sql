WITH in_force AS (
    SELECT coin_id, ingestion_time, price, price_time
    FROM (SELECT DISTINCT ingestion_time FROM protocols) JOIN chart_points
        ON price > 0 AND price_time BETWEEN ingestion_time - INTERVAL 48 HOURS AND ingestion_time
    QUALIFY row_number() OVER (PARTITION BY coin_id, ingestion_time
        ORDER BY price_time DESC, fetched_at DESC, price DESC) = 1
)
SELECT id, p.ingestion_time, gecko_id, own.price, own.price_time,
    native_tvl / benchmark.price AS tvl_in_benchmark
FROM protocols p
LEFT JOIN in_force own ON own.ingestion_time = p.ingestion_time AND own.coin_id = gecko_id
LEFT JOIN in_force benchmark
    ON benchmark.ingestion_time = p.ingestion_time AND benchmark.coin_id = 'ethereum'
