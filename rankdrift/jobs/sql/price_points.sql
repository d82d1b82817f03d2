SELECT coin_id, price_time, price, fetched_at FROM winning_points
