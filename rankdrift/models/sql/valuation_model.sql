SELECT id, ingestion_time, category, count(*) OVER fit AS peers,
    CASE WHEN peers >= 3 AND min(native_tvl) OVER fit < max(native_tvl) OVER fit
        THEN exp(regr_intercept(y, x) OVER fit + regr_slope(y, x) OVER fit * x) END AS fair_mcap,
    mcap / fair_mcap AS premium
FROM (
    SELECT *, ln(native_tvl) AS x, ln(mcap) AS y
    FROM protocols WHERE category IS NOT NULL AND mcap > 0 AND native_tvl > 0
)
WINDOW fit AS (PARTITION BY ingestion_time, category)
