SELECT ingestion_time, segment_type, metric, direction, row_number() OVER (
    PARTITION BY ingestion_time, segment_type, metric, direction
    ORDER BY total * sign, segment) AS position, segment, total
FROM (UNPIVOT segment_totals ON mcap, tvl INTO NAME metric VALUE total),
    (VALUES ('largest', -1), ('smallest', 1)) directions(direction, sign)
QUALIFY position <= 10
