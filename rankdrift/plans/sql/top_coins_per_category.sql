WITH newest AS (
    SELECT DISTINCT category_id, id, symbol,
        CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap,
        CASE WHEN isfinite(total_volume) THEN total_volume END AS total_volume
    FROM coin_markets QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY category_id)
)
SELECT category_id AS category, id, name AS category_name,
    row_number() OVER (PARTITION BY category_id ORDER BY market_cap DESC, id) AS position,
    symbol, market_cap, total_volume
FROM newest JOIN coin_categories USING (category_id) QUALIFY position <= 30
