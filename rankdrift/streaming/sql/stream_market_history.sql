SELECT history, poll_id, measure, stamp AS ingestion_timestamp, headline AS value
FROM market_histories
