SELECT id, name, slug, native_tvl AS tvl, mcap, [p.date FOR p IN history] AS date_history,
    [if(isfinite(p.total_liquidity_usd), p.total_liquidity_usd, NULL) FOR p IN history]
        AS tvl_history
FROM newest_protocols LEFT JOIN histories USING (slug)
