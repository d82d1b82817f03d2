SELECT id, ingestion_time, category, native_chain, native_tvl, rank_tvl_cat, rank_tvl_native_chain,
    CASE WHEN category IS NOT NULL THEN coalesce(
        sum(native_tvl) OVER (PARTITION BY ingestion_time, category), 0) END AS category_tvl,
    CASE WHEN native_chain IS NOT NULL THEN coalesce(
        sum(native_tvl) OVER (PARTITION BY ingestion_time, native_chain), 0) END AS native_chain_tvl
FROM ranked_protocols
