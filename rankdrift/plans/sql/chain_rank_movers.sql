WITH moves AS (
    SELECT id, ingestion_time, chain, chain_rank AS current_rank,
        lag(chain_rank) OVER (PARTITION BY id, chain ORDER BY ingestion_time) AS previous_rank,
        previous_rank - current_rank AS shift
    FROM chain_rows
)
SELECT ingestion_time, chain, if(shift > 0, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY ingestion_time, chain, shift > 0 ORDER BY abs(shift) DESC, id) AS position,
    id, previous_rank, current_rank, shift
FROM moves WHERE shift <> 0 QUALIFY position <= 5
