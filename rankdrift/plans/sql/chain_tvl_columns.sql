SELECT id, ingestion_time, name, chain_tvls['Velmora'] AS tvl_velmora,
    chain_tvls['Quorvex'] AS tvl_quorvex, chain_tvls['Kesh.Net'] AS tvl_kesh_net,
    chain_tvls['staking'] AS tvl_staking
FROM protocols
