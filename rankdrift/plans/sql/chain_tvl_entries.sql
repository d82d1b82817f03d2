SELECT id, ingestion_time, entry.key AS chains, name, entry.value AS tvl_chain_specific,
    coalesce(list_contains(p.chains, entry.key), false) AS listed
FROM (SELECT *, unnest(map_entries(chain_tvls)) AS entry FROM protocols) p
WHERE name IS NOT NULL AND entry.value IS NOT NULL
