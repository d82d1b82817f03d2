SELECT ingestion_time, id, name, category, native_chain, audits, native_tvl, mcap, mcap_nativetvl
FROM protocols WHERE id = '118'
