WITH RECURSIVE coins AS (SELECT DISTINCT id, gecko_id, cmc_id FROM cleaned),
links AS (
    SELECT a.id, b.id AS other FROM coins a JOIN coins b USING (gecko_id) WHERE gecko_id <> ''
    UNION SELECT a.id, b.id FROM coins a JOIN coins b USING (cmc_id) WHERE cmc_id <> ''
),
kin(id, member) AS (
    SELECT id, id FROM coins
    UNION SELECT kin.id, other FROM kin JOIN links ON links.id = member
)
SELECT kin.id, min(member) AS family_id, count(DISTINCT member) AS family_size,
    count(DISTINCT nullif(gecko_id, '')) AS family_coins
FROM kin JOIN coins ON coins.id = member GROUP BY ALL
