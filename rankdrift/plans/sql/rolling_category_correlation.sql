WITH returns AS (
    SELECT a.category, a.day, a.mcap / b.mcap - 1 AS r
    FROM category_days a JOIN category_days b ON a.category = b.category AND a.day = b.day + 1
    WHERE b.mcap <> 0
),
paired AS (
    SELECT a.day, a.category AS category_a, b.category AS category_b, a.r AS x, b.r AS y
    FROM returns a JOIN returns b ON a.day = b.day AND a.category > b.category
)
SELECT now.day, category_a, category_b, count(*) AS n_days,
    CASE WHEN min(p.x) < max(p.x) AND min(p.y) < max(p.y) THEN corr(p.x, p.y) END AS correlation
FROM paired now JOIN paired p USING (category_a, category_b)
WHERE p.day BETWEEN now.day - 13 AND now.day
GROUP BY ALL HAVING count(*) >= 7
