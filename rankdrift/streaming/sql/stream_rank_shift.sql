SELECT id, ingestion_time, category, rank_tvl_cat, lag(ingestion_time) OVER life AS previous_time,
    lag(rank_tvl_cat) OVER life - rank_tvl_cat AS shift
FROM ranked_protocols WHERE category IS NOT NULL
WINDOW life AS (PARTITION BY id, category ORDER BY ingestion_time)
