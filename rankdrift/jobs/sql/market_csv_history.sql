WITH polled AS (
    SELECT history, control, if(fetched_at < TIMESTAMP '2022-03-01', 1, 2) AS arrived
    FROM market_histories JOIN landed ON document_id = poll_id
        AND feed = if(history = 'defi_share', 'defi_payloads', 'global_payloads')
)
SELECT history, batch::BIGINT AS batch, count(*) FILTER (arrived < batch) AS rows_before,
    count(*) FILTER (arrived <= batch) AS rows_after,
    sum(control) FILTER (arrived <= batch) AS value_sum
FROM (VALUES ('market_cap_share'), ('market_totals'), ('defi_share')) names(history)
CROSS JOIN (VALUES (1), (2)) batches(batch)
LEFT JOIN polled USING (history)
GROUP BY ALL
