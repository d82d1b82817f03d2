SELECT id, ingestion_time, name, native_tvl AS tvl, mcap, mcap_nativetvl AS mcap_to_tvl,
    coalesce(native_tvl = 0, false) AS failed,
    count(*) FILTER (native_tvl = 0) OVER (PARTITION BY ingestion_time) AS snapshot_failures
FROM protocols
