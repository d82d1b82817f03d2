SELECT a.coin_id, b.coin_id AS benchmark, count(*) AS n_days,
    CASE WHEN min(b.r) < max(b.r) THEN regr_slope(a.r, b.r) END AS beta,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM coin_returns a JOIN coin_returns b USING (day)
WHERE b.coin_id IN ('bitcoin', 'ethereum') AND a.coin_id <> b.coin_id
GROUP BY ALL
