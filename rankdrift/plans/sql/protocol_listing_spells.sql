WITH listed AS (SELECT DISTINCT id, day FROM protocols),
numbered AS (
    SELECT a.id, a.day,
        count(*) FILTER (b.id IS NULL) OVER (PARTITION BY a.id ORDER BY a.day) AS spell
    FROM listed a LEFT JOIN day_steps USING (day)
    LEFT JOIN listed b ON b.id = a.id AND b.day = day_before
)
SELECT id, spell, min(day) AS first_day, max(day) AS last_day, count(*) AS run_days,
    max(day) = (SELECT max(day) FROM listed) AS ongoing
FROM numbered GROUP BY id, spell
