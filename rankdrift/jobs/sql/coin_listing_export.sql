WITH coins AS (
    SELECT DISTINCT category_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, id, symbol,
        name, CASE WHEN isfinite(current_price) THEN current_price END AS current_price,
        CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap,
        CASE WHEN isfinite(total_volume) THEN total_volume END AS total_volume,
        CASE WHEN isfinite(fully_diluted_valuation) THEN fully_diluted_valuation END
            AS fully_diluted_valuation,
        CASE WHEN isfinite(total_supply) THEN total_supply END AS total_supply
    FROM coin_markets WHERE category_id IN ('decentralized-finance-defi', 'defi-index')
)
SELECT category_id, fetched_at, id, row_number() OVER (
    PARTITION BY category_id, fetched_at ORDER BY market_cap DESC, id) AS position,
    * EXCLUDE (category_id, fetched_at, id)
FROM coins QUALIFY position <= 100
