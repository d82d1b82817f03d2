WITH market AS (
    SELECT day, ingestion_time, sum(native_tvl) AS market_tvl FROM closing_protocols GROUP BY ALL
),
shares AS (
    SELECT day, segment_type, segment, tvl, tvl / nullif(market_tvl, 0) AS share
    FROM segment_totals JOIN market USING (ingestion_time) WHERE segment_type <> 'chain'
)
SELECT a.*, b.share AS share_week_ago
FROM shares a
LEFT JOIN shares b ON (a.segment_type, a.segment, a.day) = (b.segment_type, b.segment, b.day + 7)
