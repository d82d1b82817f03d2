SELECT coin_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
    arg_max(price, day) / arg_min(price, day) - 1 AS total_return, stddev_samp(r) AS volatility,
    max(1 - price / peak) AS max_drawdown
FROM (SELECT *, max(price) OVER (PARTITION BY coin_id ORDER BY day) AS peak FROM closes)
LEFT JOIN coin_returns USING (coin_id, day)
GROUP BY coin_id
