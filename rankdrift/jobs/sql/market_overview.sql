WITH overview AS (
    FROM nodes WHERE feed = 'overview_payloads'
    QUALIFY NOT bool_or(path IN ('$.status', '$.error')) OVER (PARTITION BY document_id)
)
SELECT m.document_id AS payload_id, s.key AS sector, m.key AS measure, m.fetched_at,
    m.number AS number_value,
    CASE WHEN m.type = 'VARCHAR' AND m.number IS NULL THEN m.text END AS text_value
FROM overview root
JOIN overview s ON s.document_id = root.document_id AND s.parent = root.node AND s.type = 'OBJECT'
JOIN overview m ON m.document_id = s.document_id AND m.parent = s.node
WHERE root.parent IS NULL AND root.type = 'OBJECT'
