WITH held AS (SELECT DISTINCT ingestion_time, gecko_id FROM category_leaders WHERE gecko_id <> ''),
days AS (
    SELECT d.day, count(gecko_id) AS holdings, count(r) AS priced,
        coalesce(avg(r), 0) AS next_day_return
    FROM (SELECT DISTINCT day, ingestion_time FROM closing_protocols) d
    LEFT JOIN held USING (ingestion_time)
    LEFT JOIN coin_returns c ON coin_id = gecko_id AND c.day = d.day + 1
    GROUP BY ALL
)
SELECT *, product(1 + next_day_return) OVER (ORDER BY day) AS growth FROM days
