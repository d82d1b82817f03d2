WITH league AS (
    SELECT ingestion_time, segment_type, segment, mcap, tvl,
        dense_rank() OVER (peers ORDER BY mcap DESC) AS rank_mcap,
        dense_rank() OVER (peers ORDER BY tvl DESC) AS rank_tvl
    FROM segment_totals
    WINDOW peers AS (PARTITION BY ingestion_time, segment_type)
)
SELECT *, lag(rank_mcap) OVER history - rank_mcap AS shift_mcap,
    lag(rank_tvl) OVER history - rank_tvl AS shift_tvl
FROM league
WINDOW history AS (PARTITION BY segment_type, segment ORDER BY ingestion_time)
