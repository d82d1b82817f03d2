WITH held AS (
    SELECT id, day, category, coalesce(native_tvl, 0) AS tvl
    FROM closing_protocols WHERE category IS NOT NULL
),
now AS (SELECT id, day, category, tvl AS new FROM held JOIN day_steps USING (day)),
earlier AS (
    SELECT id, s.day, category, tvl AS old FROM held JOIN day_steps s ON held.day = day_before
)
SELECT day, category, coalesce(sum(old), 0) AS opening_tvl,
    coalesce(sum(new - old) FILTER (new > old), 0) AS inflow,
    coalesce(sum(old - new) FILTER (new < old), 0) AS outflow,
    coalesce(sum(new) FILTER (old IS NULL), 0) AS joined_tvl,
    coalesce(sum(old) FILTER (new IS NULL), 0) AS left_tvl, coalesce(sum(new), 0) AS closing_tvl
FROM now FULL JOIN earlier USING (id, day, category) GROUP BY ALL
