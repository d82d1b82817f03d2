SELECT c.id, c.ingestion_time, chain, c.name, c.gecko_id, c.native_chain, c.category, c.mcap,
    c.native_tvl, tvl_chain_specific, COLUMNS('^rank_'), chain_rank AS rank_tvl_chain_specific,
    sector.mcap AS category_agg_mcap, sector.tvl AS category_agg_tvl,
    home.mcap AS native_chain_agg_mcap, home.tvl AS native_chain_agg_tvl,
    listed.mcap AS chain_specific_agg_mcap, listed.tvl AS chain_specific_agg_tvl
FROM chain_rows c
JOIN ranked_protocols USING (id, ingestion_time)
LEFT JOIN segment_totals sector ON sector.ingestion_time = c.ingestion_time
    AND sector.segment_type = 'category' AND sector.segment = c.category
LEFT JOIN segment_totals home ON home.ingestion_time = c.ingestion_time
    AND home.segment_type = 'native_chain' AND home.segment = c.native_chain
LEFT JOIN segment_totals listed ON listed.ingestion_time = c.ingestion_time
    AND listed.segment_type = 'chain' AND listed.segment = c.chain
