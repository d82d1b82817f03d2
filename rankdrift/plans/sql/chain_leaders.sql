SELECT id, ingestion_time, chain, name, chain_position, chain_tvl, tvl_chain_specific,
    chain_rank AS rank_tvl_chain_specific
FROM chain_rows JOIN (
    SELECT segment AS chain, ingestion_time, tvl AS chain_tvl,
        row_number() OVER (PARTITION BY ingestion_time ORDER BY tvl DESC, segment) AS chain_position
    FROM segment_totals WHERE segment_type = 'chain'
) USING (chain, ingestion_time)
WHERE chain_position <= 10 AND chain_rank <= 3
