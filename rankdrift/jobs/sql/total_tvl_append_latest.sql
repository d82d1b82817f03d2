SELECT date, total_liquidity_usd, payload_id
FROM (FROM total_tvl_points QUALIFY place = max(place) OVER (PARTITION BY payload_id))
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at, payload_id) = 1
