WITH moves AS (
    SELECT *, lag(current_rank) OVER (
        PARTITION BY id, native_chain, metric ORDER BY ingestion_time) AS previous_rank,
        previous_rank - current_rank AS shift
    FROM (
        SELECT id, ingestion_time, native_chain, unnest(['mcap', 'tvl']) AS metric,
            unnest([rank_mcap_native_chain, rank_tvl_native_chain]) AS current_rank
        FROM ranked_protocols
    )
)
SELECT ingestion_time, native_chain, metric, if(shift > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY ingestion_time, native_chain, metric, shift > 0
        ORDER BY abs(shift) DESC, id) AS position,
    id, previous_rank, current_rank, shift
FROM moves WHERE shift <> 0 QUALIFY position <= 5
