SELECT coin, updated_at::DATE AS day, count(*) AS updates, arg_min(share, updated_at) AS open_share,
    arg_max(share, updated_at) AS close_share, min(share) AS low_share, max(share) AS high_share,
    avg(share) AS mean_share
FROM coin_shares
WHERE share IS NOT NULL AND poll_id IN (SELECT max(poll_id) FROM global_polls GROUP BY updated_at)
GROUP BY ALL
