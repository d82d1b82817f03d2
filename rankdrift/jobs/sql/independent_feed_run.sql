WITH loadable AS (
    SELECT 'global_payloads' AS feed, poll_id AS document_id, true AS intact FROM global_polls
    UNION SELECT 'defi_payloads', poll_id, true FROM defi_polls
    UNION SELECT 'total_tvl_payloads', payload_id, true FROM total_tvl_points
    UNION SELECT feed, document_id, true FROM nodes
    WHERE feed = 'category_payloads' AND path = '$.data' AND type = 'ARRAY'
),
sources(source) AS (
    VALUES ('global_payloads'), ('defi_payloads'), ('category_payloads'), ('protocol_snapshots'),
        ('total_tvl_payloads')
),
deliveries AS (
    SELECT fetched_at::DATE AS run_date, feed AS source, coalesce(intact, false) AS intact
    FROM landed LEFT JOIN loadable USING (feed, document_id) WHERE feed IN (FROM sources)
    UNION ALL
    SELECT ingestion_time::DATE, 'protocol_snapshots', true FROM cleaned GROUP BY ingestion_time
)
SELECT run_date, source, count(intact) AS received, count(*) FILTER (intact) AS accepted,
    CASE WHEN received = 0 THEN 'absent' WHEN accepted = 0 THEN 'failed' ELSE 'loaded' END AS status
FROM (SELECT DISTINCT run_date FROM deliveries) CROSS JOIN sources
LEFT JOIN deliveries USING (run_date, source)
GROUP BY run_date, source
