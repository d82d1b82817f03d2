SELECT poll_id, g.fetched_at, usd AS total_market_cap_usd, defi_market_cap,
    defi_dominance AS reported_dominance,
    100 * defi_market_cap / nullif(usd, 0) AS computed_dominance
FROM global_polls g JOIN defi_polls d USING (poll_id)
WHERE abs(epoch_us(g.fetched_at) - epoch_us(d.fetched_at)) <= 780000000
