WITH starts AS (
    SELECT id, name, category, native_chain, ingestion_time AS valid_from FROM protocols
    QUALIFY [name, category, native_chain] IS DISTINCT FROM
        lag([name, category, native_chain]) OVER (PARTITION BY id ORDER BY ingestion_time)
),
versions AS (
    SELECT id, row_number() OVER life AS version, * EXCLUDE (id),
        lead(valid_from) OVER life AS valid_to
    FROM starts WINDOW life AS (PARTITION BY id ORDER BY valid_from)
)
SELECT v.*, count(*) AS snapshots
FROM versions v JOIN protocols p
    ON p.id = v.id AND ingestion_time >= valid_from AND coalesce(ingestion_time < valid_to, true)
GROUP BY ALL
