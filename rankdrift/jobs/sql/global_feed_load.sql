SELECT history AS table_name, stamp::DATE AS ingestion_date, count(*) AS total_rows,
    min(stamp) AS first_time, max(stamp) AS last_time, sum(control) AS value_sum
FROM market_histories GROUP BY ALL
