WITH updates AS (
    SELECT *, last_updated::DATE AS day FROM category_elements
    WHERE id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, last_updated ORDER BY fetched_at DESC, payload_id DESC, place DESC) = 1
), days AS (
    SELECT id, day, category, count(*) OVER (PARTITION BY id, day) AS updates, market_cap, volume,
        CASE WHEN isfinite(volume / nullif(market_cap, 0)) THEN volume / market_cap END AS turnover
    FROM updates QUALIFY last_updated = max(last_updated) OVER (PARTITION BY id, day)
)
SELECT *, lag(rank_mcap) OVER (PARTITION BY id ORDER BY day) - rank_mcap AS shift
FROM (
    SELECT *, CASE WHEN market_cap IS NOT NULL
        THEN dense_rank() OVER (PARTITION BY day ORDER BY market_cap DESC) END AS rank_mcap
    FROM days
)
