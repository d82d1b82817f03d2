SELECT id, ingestion_time, native_chain, native_chain_mcap, mcap_nativetvl,
    rank_mcap_tvl_native_chain, coalesce(rank_mcap_tvl_native_chain <= 3, false) AS selected
FROM ranked_protocols JOIN (
    SELECT segment AS native_chain, ingestion_time, mcap AS native_chain_mcap
    FROM segment_totals WHERE segment_type = 'native_chain'
    QUALIFY row_number() OVER (PARTITION BY ingestion_time ORDER BY mcap DESC, segment) <= 10
) USING (native_chain, ingestion_time)
