SELECT id, ingestion_time, name, gecko_id, category, category_position, category_tvl, native_tvl,
    rank_tvl_cat
FROM category_leaders
