SELECT date_trunc('hour', updated_at) AS hour_start, count(*) AS observations,
    first(usd ORDER BY updated_at, usd) AS open_usd,
    last(usd ORDER BY updated_at, usd) AS close_usd,
    min(usd) AS low_usd, max(usd) AS high_usd
FROM (SELECT DISTINCT updated_at, usd FROM global_polls WHERE usd IS NOT NULL) GROUP BY ALL
