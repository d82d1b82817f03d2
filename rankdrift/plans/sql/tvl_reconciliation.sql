WITH matched AS (
    SELECT id, CASE WHEN native_tvl = 0 AND tvl = 0 THEN 0
        ELSE abs(native_tvl - tvl) / greatest(abs(native_tvl), abs(tvl)) END AS gap
    FROM protocols p LEFT JOIN history_points h ON h.slug = p.slug
        AND point_time BETWEEN ingestion_time - INTERVAL 24 HOURS AND ingestion_time
    QUALIFY row_number() OVER (
        PARTITION BY id, ingestion_time ORDER BY point_time DESC, place DESC) = 1
)
SELECT id, count(*) AS snapshots, count(gap) AS compared,
    count(*) FILTER (gap > 0.05) AS mismatches, max(gap) AS max_gap
FROM matched GROUP BY id
