WITH wanted AS (
    SELECT 'slug' AS kind, slug AS request_key FROM newest_protocols WHERE slug <> ''
    UNION SELECT 'coin', gecko_id FROM newest_protocols WHERE gecko_id <> ''
    UNION VALUES ('coin', 'bitcoin'), ('coin', 'ethereum')
), known AS (
    SELECT 'slug' AS kind, slug AS request_key,
        make_timestamp(max(point.date) * 1000000) AS last_point
    FROM (SELECT slug, unnest(tvl) AS point FROM tvl_histories)
    WHERE isfinite(point.total_liquidity_usd) GROUP BY slug
    UNION ALL
    SELECT 'coin', coin_id, max(price_time) FROM chart_points GROUP BY coin_id
)
SELECT kind, request_key, last_point,
    CASE kind WHEN 'slug' THEN 'https://tvl.example/protocol/' || request_key
        ELSE 'https://coins.example/api/v3/coins/' || request_key
            || '/market_chart/range?vs_currency=usd&from='
            || epoch_us(greatest(TIMESTAMP '2021-03-01', last_point)) // 1000000
            || '&to=' || epoch_us(newest) // 1000000 END AS url,
    CASE kind WHEN 'slug' THEN 1 ELSE (44 + row_number() OVER (
        PARTITION BY kind ORDER BY request_key NOT IN ('bitcoin', 'ethereum'), request_key)) // 45
    END AS batch,
    65 * (batch - 1) AS wait_seconds
FROM wanted LEFT JOIN known USING (kind, request_key),
    (SELECT max(ingestion_time) AS newest FROM cleaned)
WHERE last_point IS NULL OR last_point < newest::DATE
