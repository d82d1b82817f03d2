WITH valuations AS (
    SELECT id AS coin_id, fully_diluted_valuation AS fdv FROM coin_markets WHERE isfinite(fdv)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fdv DESC) = 1
),
volumes AS (
    SELECT coin_id, epoch_ms(TRY_CAST(pair[1] AS BIGINT))::DATE AS day, pair[2] AS volume
    FROM (SELECT coin_id, fetched_at, unnest(total_volumes) AS pair FROM price_charts)
    WHERE isfinite(volume) AND day BETWEEN DATE '2021-04-01' AND DATE '2022-03-31'
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, day ORDER BY pair[1] DESC, fetched_at DESC, volume DESC) = 1
)
SELECT coin_id, fdv, count(volume) AS volume_days, coalesce(sum(volume), 0) AS volume_12m,
    0.003::DOUBLE AS take_rate,
    CASE WHEN volume_12m > 0 THEN fdv / (volume_12m * take_rate) END AS price_to_sales
FROM valuations LEFT JOIN volumes USING (coin_id) GROUP BY coin_id, fdv
