WITH gaps AS (
    SELECT poll_id, fetched_at,
        epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (ORDER BY fetched_at, poll_id)) AS gap
    FROM global_polls
)
SELECT min(fetched_at) AS first_poll, max(fetched_at) AS last_poll, count(*) AS polls,
    max(gap) FILTER (gap > 1560000000) // 1000000 AS gap_seconds
FROM (SELECT *, count(*) FILTER (gap > 1560000000) OVER (ORDER BY fetched_at) AS stretch FROM gaps)
GROUP BY stretch
