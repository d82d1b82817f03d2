SELECT segment_type, ingestion_time, id, segment, name, mcap, tvl,
    CASE WHEN mcap IS NOT NULL THEN dense_rank() OVER (peers ORDER BY mcap DESC) END AS rank_mcap,
    CASE WHEN tvl IS NOT NULL THEN dense_rank() OVER (peers ORDER BY tvl DESC) END AS rank_tvl,
    coalesce(sum(mcap) OVER peers, 0) AS segment_mcap,
    coalesce(sum(tvl) OVER peers, 0) AS segment_tvl
FROM memberships
WHERE day BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
    AND segment = CASE segment_type WHEN 'category' THEN 'Swap Venues' ELSE 'Velmora' END
WINDOW peers AS (PARTITION BY segment_type, ingestion_time)
