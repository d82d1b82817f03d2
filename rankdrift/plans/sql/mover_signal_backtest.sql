WITH readings AS (
    SELECT id, day, category, unnest(['mcap', 'tvl']) AS metric,
        unnest([mcap, native_tvl]) AS value, unnest([rank_mcap_cat, rank_tvl_cat]) AS place
    FROM ranked_protocols SEMI JOIN closing_protocols USING (ingestion_time)
), scored AS (
    SELECT c.id, c.day, c.category, c.metric, e.value AS size,
        l.value / c.value - 1 AS later_return, unnest(['rank', 'percent']) AS signal,
        unnest([e.place - c.place, c.value / e.value - 1]) AS score
    FROM readings c
    JOIN readings e ON (e.id, e.metric, e.day) = (c.id, c.metric, c.day - 7)
    LEFT JOIN readings l ON (l.id, l.metric, l.day) = (c.id, c.metric, c.day + 7)
    WHERE e.category = c.category AND e.value > 0 AND c.value > 0
), picked AS (
    FROM scored WHERE score > 0 AND isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY day, metric, signal, category ORDER BY score DESC, id) <= 5
)
SELECT day, metric, signal, count(*) AS picks, count(*) FILTER (signals = 2) AS shared,
    median(size) AS median_size, count(later_return) AS followed,
    median(later_return) FILTER (isfinite(later_return)) AS median_return
FROM (SELECT *, count(*) OVER (PARTITION BY day, metric, id) AS signals FROM picked)
GROUP BY ALL
