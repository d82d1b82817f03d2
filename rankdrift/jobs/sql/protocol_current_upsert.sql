SELECT id, name, category, native_chain, native_tvl, mcap,
    min(ingestion_time) OVER (PARTITION BY id) AS first_seen, ingestion_time AS last_seen,
    ingestion_time = max(ingestion_time) OVER () AS active
FROM protocols QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY id)
