SELECT id, day, category, tvl, dense_rank() OVER (peers ORDER BY tvl DESC) AS rank_tvl_cat,
    sum(tvl) OVER peers AS category_tvl
FROM (
    SELECT id, slug, category FROM protocols
    QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY id)
) JOIN history_days USING (slug)
WHERE category IS NOT NULL
WINDOW peers AS (PARTITION BY day, category)
