WITH readings AS (
    SELECT id, ingestion_time, category, native_tvl AS tvl, (
        SELECT max(native_tvl) FROM protocols
        WHERE id = p.id AND ingestion_time < p.ingestion_time
            AND ingestion_time >= p.ingestion_time - INTERVAL 168 HOURS
    ) AS peak_tvl
    FROM protocols p WHERE native_tvl IS NOT NULL
)
SELECT * EXCLUDE (low)
FROM (SELECT *, coalesce(peak_tvl > 0 AND peak_tvl >= 2 * tvl, false) AS low FROM readings)
QUALIFY low AND NOT lag(low, 1, false) OVER (PARTITION BY id ORDER BY ingestion_time)
