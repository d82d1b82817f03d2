WITH counted AS (
    SELECT ingestion_time, count(DISTINCT id) AS protocols,
        count(*) - count(DISTINCT id) AS repeated_rows,
        count(DISTINCT id) FILTER (NOT regexp_full_match(id, '[0-9]{1,18}')) AS bad_id,
        count(DISTINCT id) FILTER (audits IS NULL) AS bad_audits,
        count(DISTINCT id) FILTER (native_tvl IS NULL OR native_tvl < 0) AS bad_tvl,
        count(DISTINCT id) FILTER (category IS NULL OR native_chain IS NULL) AS no_segment,
        count(DISTINCT id) FILTER (
            len([c FOR c IN chains IF c IS NOT NULL AND chain_tvls[c] IS NULL]) > 0
        ) AS unpriced_chain
    FROM cleaned GROUP BY ingestion_time
)
SELECT *, protocols >= lag(protocols, 1, 0) OVER (ORDER BY ingestion_time) / 2 AS published
FROM counted
