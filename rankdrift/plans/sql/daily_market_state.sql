WITH market AS (
    SELECT fetched_at::DATE AS day, usd AS total_market_cap_usd FROM global_polls
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, poll_id DESC) = 1
),
defi AS (
    SELECT fetched_at::DATE AS day, defi_market_cap FROM defi_polls
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, poll_id DESC) = 1
),
tracked AS (
    SELECT day, count(*) AS protocols, coalesce(sum(native_tvl), 0) AS protocol_tvl
    FROM closing_protocols GROUP BY day
)
SELECT *, defi_market_cap / nullif(protocol_tvl, 0) AS mcap_to_tvl
FROM market FULL JOIN defi USING (day) FULL JOIN tracked USING (day)
