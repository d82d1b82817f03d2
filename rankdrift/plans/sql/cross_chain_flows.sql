WITH held AS (FROM chain_rows SEMI JOIN closing_protocols USING (ingestion_time)),
changes AS (
    SELECT a.id, a.day, a.chain, a.tvl_chain_specific - b.tvl_chain_specific AS change
    FROM held a JOIN day_steps USING (day)
    JOIN held b ON a.id = b.id AND a.chain = b.chain AND b.day = day_before
),
turnovers AS (
    SELECT id, day,
        greatest(sum(change) FILTER (change > 0), sum(-change) FILTER (change < 0)) AS turnover
    FROM changes GROUP BY ALL
)
SELECT day, loser.chain AS from_chain, gainer.chain AS to_chain,
    sum(-loser.change * gainer.change / turnover) AS moved_tvl, count(*) AS protocols
FROM changes loser JOIN changes gainer USING (id, day) JOIN turnovers USING (id, day)
WHERE loser.change < 0 AND gainer.change > 0 GROUP BY ALL
