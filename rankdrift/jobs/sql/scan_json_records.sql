SELECT ingestion_time, count(*) AS records, count(DISTINCT id) AS protocols,
    coalesce(sum(len(chains)), 0)::BIGINT AS list_entries,
    coalesce(sum(cardinality(chain_tvls)), 0)::BIGINT AS map_entries,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
    coalesce(sum(native_tvl), 0) AS tvl_sum
FROM cleaned GROUP BY ingestion_time
