WITH names AS (
    SELECT name, nullif(trim(regexp_replace(
        lower(split_part(name, '(', 1)), '[ \t\n\r]+', ' ', 'g'), ' '), '') AS compared
    FROM (SELECT name FROM protocols UNION SELECT name FROM sector_projects)
), bearers AS (
    SELECT compared, count(DISTINCT id) AS candidates, max(id) AS bearer
    FROM protocols JOIN names USING (name) GROUP BY compared
), latest AS (
    FROM protocols QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY id)
)
SELECT s.name, s.category AS sector,
    CASE WHEN isfinite(s.locked_usd) THEN s.locked_usd END AS locked_usd,
    coalesce(b.candidates, 0) AS candidates,
    CASE WHEN b.candidates IS NULL THEN 'unmatched' WHEN b.candidates = 1 THEN 'matched'
        ELSE 'ambiguous' END AS status,
    l.id, l.category, l.native_tvl AS tvl,
    CASE WHEN isfinite(s.locked_usd / nullif(tvl, 0)) THEN s.locked_usd / tvl END AS tvl_ratio
FROM sector_projects s
LEFT JOIN names n ON n.name = s.name
LEFT JOIN bearers b ON b.compared = n.compared
LEFT JOIN latest l ON l.id = b.bearer AND b.candidates = 1
