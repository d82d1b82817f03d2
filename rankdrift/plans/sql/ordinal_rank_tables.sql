SELECT id, ingestion_time, native_chain, category, mcap, native_tvl, mcap_nativetvl,
    CASE WHEN native_chain IS NOT NULL
        THEN row_number() OVER (home ORDER BY mcap DESC, id) END AS rank_mcap_native_chain,
    CASE WHEN native_chain IS NOT NULL
        THEN row_number() OVER (home ORDER BY native_tvl DESC, id) END AS rank_tvl_native_chain,
    CASE WHEN category IS NOT NULL
        THEN row_number() OVER (sector ORDER BY mcap DESC, id) END AS rank_mcap_cat,
    CASE WHEN category IS NOT NULL
        THEN row_number() OVER (sector ORDER BY native_tvl DESC, id) END AS rank_tvl_cat,
    CASE WHEN native_chain IS NOT NULL
        THEN row_number() OVER (home ORDER BY mcap_nativetvl, id) END AS rank_mcap_tvl_native_chain,
    CASE WHEN category IS NOT NULL
        THEN row_number() OVER (sector ORDER BY mcap_nativetvl, id) END AS rank_mcap_tvl_cat
FROM protocols WHERE mcap > 0
WINDOW home AS (PARTITION BY ingestion_time, native_chain),
    sector AS (PARTITION BY ingestion_time, category)
