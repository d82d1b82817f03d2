WITH returns AS (
    SELECT category, day,
        CASE WHEN NOT bool_or(previous IS NULL OR previous = 0 AND mcap = 0) OVER (PARTITION BY day)
            THEN mcap / nullif(previous, 0) - 1 END AS r
    FROM category_panel WHERE category <> 'Reserve Currencies'
),
paired AS (
    SELECT a.category AS category_a, b.category AS category_b,
        CASE WHEN b.r IS NOT NULL THEN a.r END AS x, CASE WHEN a.r IS NOT NULL THEN b.r END AS y
    FROM returns a JOIN returns b ON a.day = b.day AND a.category > b.category
)
SELECT category_a, category_b, count(x) AS n_days,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY ALL
