SELECT chain, ingestion_time, count(*) AS protocols, coalesce(sum(mcap), 0) AS mcap,
    coalesce(sum(mcap) FILTER (len(list_distinct(chains)) > 1), 0) AS multichain_mcap
FROM chain_rows WHERE chain IS NOT NULL GROUP BY ALL
