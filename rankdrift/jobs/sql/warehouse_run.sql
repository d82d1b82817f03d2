SELECT table_name, coalesce(total_rows, 0)::BIGINT AS total_rows, n_columns::BIGINT AS n_columns
FROM (
    SELECT 'market_cap_share', count(*), 5 FROM coin_shares
    UNION ALL SELECT 'market_totals', count(*), 6 FROM global_polls
    UNION ALL SELECT 'defi_share', count(*), 10 FROM defi_polls
    UNION ALL SELECT 'category_feed', count(*), 6 FROM category_elements
    UNION ALL SELECT 'total_tvl', count(*), 2 FROM newest_total_tvl
    UNION ALL SELECT 'clean_protocols', sum(clean_rows), 20 FROM snapshot_counts
    UNION ALL SELECT 'protocol_ranks', sum(ranked_rows), 19 FROM snapshot_counts
    UNION ALL SELECT 'protocol_chain_ranks', sum(chain_rows), 8 FROM snapshot_counts
    UNION ALL SELECT 'native_chain_agg', sum(native_chains), 4 FROM snapshot_counts
    UNION ALL SELECT 'category_agg', sum(categories), 4 FROM snapshot_counts
    UNION ALL SELECT 'chain_specific_agg', sum(listed_chains), 3 FROM snapshot_counts
) sizes(table_name, total_rows, n_columns)
