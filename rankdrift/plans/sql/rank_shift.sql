SELECT id, ingestion_time, category, native_chain,
    lag(rank_mcap_native_chain) OVER home - rank_mcap_native_chain AS shift_mcap_native_chain,
    lag(rank_tvl_native_chain) OVER home - rank_tvl_native_chain AS shift_tvl_native_chain,
    lag(rank_mcap_tvl_native_chain) OVER home - rank_mcap_tvl_native_chain
        AS shift_mcap_tvl_native_chain,
    lag(rank_mcap_cat) OVER sector - rank_mcap_cat AS shift_mcap_cat,
    lag(rank_tvl_cat) OVER sector - rank_tvl_cat AS shift_tvl_cat,
    lag(rank_mcap_tvl_cat) OVER sector - rank_mcap_tvl_cat AS shift_mcap_tvl_cat
FROM ranked_protocols
WINDOW home AS (PARTITION BY id, native_chain ORDER BY ingestion_time),
    sector AS (PARTITION BY id, category ORDER BY ingestion_time)
