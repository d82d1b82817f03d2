SELECT *, (
    SELECT coalesce(sum(native_tvl), 0) FROM protocols SEMI JOIN storable USING (id, ingestion_time)
    WHERE category IS NOT NULL AND ingestion_time = s.ingestion_time
) AS category_tvl
FROM snapshot_counts s
