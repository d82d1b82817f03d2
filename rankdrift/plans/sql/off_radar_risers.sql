WITH places AS (
    SELECT *, dense_rank() OVER (PARTITION BY day, category, metric ORDER BY value DESC) AS place
    FROM (
        SELECT id, day, category, unnest(['mcap', 'tvl']) AS metric,
            unnest([mcap, native_tvl]) AS value
        FROM closing_protocols
    )
    WHERE value IS NOT NULL
)
SELECT a.id, a.day, a.metric, a.category, b.place AS earlier_rank, a.place AS current_rank,
    b.value AS earlier_value, a.value AS current_value
FROM places a JOIN places b
    ON a.id = b.id AND a.category = b.category AND a.metric = b.metric AND a.day = b.day + 7
WHERE b.place > 3 AND a.place <= b.place / 2 AND a.value > b.value
