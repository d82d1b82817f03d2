SELECT id, ingestion_time, chain, tvl_chain_specific, row_number() OVER (
    PARTITION BY ingestion_time, chain ORDER BY tvl_chain_specific DESC, id) AS position
FROM chain_rows WHERE mcap > 0 AND chain IS NOT NULL
