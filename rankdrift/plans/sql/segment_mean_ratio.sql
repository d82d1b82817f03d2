SELECT segment_type, segment, ingestion_time, count(*) AS protocols,
    count(mcap_nativetvl) AS rated, avg(mcap_nativetvl) AS mean_ratio
FROM memberships WHERE segment_type <> 'chain' AND segment IS NOT NULL GROUP BY ALL
