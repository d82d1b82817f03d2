WITH
-- Protocols ---------------------------------------------------------------------------------------
cleaned AS (
    SELECT * REPLACE (CASE WHEN isfinite(mcap_nativetvl) THEN mcap_nativetvl END AS mcap_nativetvl)
    FROM (
        SELECT *, mcap / nullif(native_tvl, 0) AS mcap_nativetvl
        FROM (
            SELECT id, name, symbol, chain AS native_chain,
                CASE WHEN s.audits IS NULL THEN 0
                    WHEN regexp_full_match(s.audits, '[0-9]{1,18}') THEN s.audits::BIGINT
                END AS audits,
                audit_note, gecko_id, cmc_id, category, chains, slug, description,
                map_from_entries([
                    {key: e.key, value: CASE WHEN isfinite(e.value) THEN e.value END}
                    FOR e IN map_entries(s.chain_tvls)
                ]) AS chain_tvls,
                CASE WHEN isfinite(s.tvl) THEN s.tvl END AS native_tvl,
                CASE WHEN isfinite(s.mcap) THEN s.mcap END AS mcap,
                CASE WHEN isfinite(s.change_1d) THEN s.change_1d END AS change_1d,
                CASE WHEN isfinite(s.change_7d) THEN s.change_7d END AS change_7d,
                CASE WHEN isfinite(s.staking) THEN s.staking END AS staking,
                CASE WHEN isfinite(s.fdv) THEN s.fdv END AS fdv,
                make_timestamp(epoch_us(s.ingestion_time)) AS ingestion_time
            FROM protocol_snapshots s
        )
    )
),
storable AS (
    SELECT * FROM cleaned WHERE regexp_full_match(id, '[0-9]{1,18}') AND audits IS NOT NULL
),
protocols AS (
    SELECT *, ingestion_time::DATE AS day FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY id, ingestion_time) = 1
),
closing_protocols AS (
    SELECT * FROM protocols QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY day)
),
day_steps AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS day_before FROM (SELECT DISTINCT day FROM protocols)
    QUALIFY day_before IS NOT NULL
),
chain_rows AS (
    SELECT *, CASE WHEN tvl_chain_specific IS NOT NULL THEN dense_rank() OVER (
        PARTITION BY ingestion_time, chain ORDER BY tvl_chain_specific DESC) END AS chain_rank
    FROM (
        SELECT *, chain_tvls[chain] AS tvl_chain_specific
        FROM (
            SELECT *, unnest(CASE WHEN len(chains) > 0 THEN chains ELSE [NULL] END) AS chain
            FROM protocols
        )
        QUALIFY row_number() OVER (PARTITION BY id, ingestion_time, chain) = 1
    )
),
ranked_protocols AS (
    SELECT *,
        CASE WHEN native_chain IS NOT NULL AND mcap IS NOT NULL
            THEN dense_rank() OVER (home ORDER BY mcap DESC) END AS rank_mcap_native_chain,
        CASE WHEN native_chain IS NOT NULL AND native_tvl IS NOT NULL
            THEN dense_rank() OVER (home ORDER BY native_tvl DESC) END AS rank_tvl_native_chain,
        CASE WHEN category IS NOT NULL AND mcap IS NOT NULL
            THEN dense_rank() OVER (sector ORDER BY mcap DESC) END AS rank_mcap_cat,
        CASE WHEN category IS NOT NULL AND native_tvl IS NOT NULL
            THEN dense_rank() OVER (sector ORDER BY native_tvl DESC) END AS rank_tvl_cat,
        CASE WHEN native_chain IS NOT NULL AND mcap_nativetvl IS NOT NULL
            THEN dense_rank() OVER (home ORDER BY mcap_nativetvl) END AS rank_mcap_tvl_native_chain,
        CASE WHEN category IS NOT NULL AND mcap_nativetvl IS NOT NULL
            THEN dense_rank() OVER (sector ORDER BY mcap_nativetvl) END AS rank_mcap_tvl_cat
    FROM protocols
    WINDOW home AS (PARTITION BY ingestion_time, native_chain),
        sector AS (PARTITION BY ingestion_time, category)
),
newest_protocols AS (
    SELECT * FROM ranked_protocols QUALIFY ingestion_time = max(ingestion_time) OVER ()
),

-- Segments ----------------------------------------------------------------------------------------
memberships AS (
    SELECT 'category' AS segment_type, category AS segment, native_tvl AS tvl, * FROM protocols
    UNION ALL
    SELECT 'native_chain', native_chain, native_tvl, * FROM protocols
    UNION ALL
    SELECT 'chain', chain, tvl_chain_specific, * EXCLUDE (chain, tvl_chain_specific, chain_rank)
    FROM chain_rows
),
segment_totals AS (
    SELECT segment_type, segment, ingestion_time,
        coalesce(fsum(mcap ORDER BY mcap), 0) AS mcap, coalesce(fsum(tvl ORDER BY tvl), 0) AS tvl
    FROM memberships WHERE segment IS NOT NULL GROUP BY ALL
),
category_totals AS (
    SELECT segment AS category, ingestion_time, mcap, tvl AS native_tvl
    FROM segment_totals WHERE segment_type = 'category'
),
category_leaders AS (
    SELECT * FROM ranked_protocols JOIN (
        SELECT category, ingestion_time, native_tvl AS category_tvl, row_number() OVER (
            PARTITION BY ingestion_time ORDER BY native_tvl DESC, category) AS category_position
        FROM category_totals
    ) USING (category, ingestion_time)
    WHERE category_position <= 10 AND rank_tvl_cat <= 3
),
category_days AS (
    SELECT category, ingestion_time::DATE AS day, arg_max(mcap, ingestion_time) AS mcap
    FROM category_totals GROUP BY ALL
),
category_panel AS (
    SELECT category, g.day, c.mcap, coalesce(c.day < g.day, false) AS filled,
        lag(c.mcap) OVER (PARTITION BY category ORDER BY g.day) AS previous
    FROM (
        FROM (SELECT DISTINCT category FROM category_days), (SELECT DISTINCT day FROM category_days)
    ) g ASOF LEFT JOIN category_days c USING (category, day)
),

-- Histories and charts ----------------------------------------------------------------------------
request_keys AS (
    SELECT 'slug' AS kind, slug AS request_key FROM cleaned WHERE slug <> ''
    UNION SELECT 'coin', gecko_id FROM cleaned WHERE gecko_id <> ''
    UNION VALUES ('coin', 'bitcoin'), ('coin', 'ethereum')
),
fetches AS (
    SELECT 'slug' AS kind, slug AS request_key, fetch_id,
        make_timestamp(epoch_us(fetched_at)) AS fetched_at, len(tvl) AS n_points, message
    FROM tvl_histories
    UNION
    SELECT 'coin', coin_id, fetch_id, make_timestamp(epoch_us(fetched_at)), len(prices), message
    FROM price_charts
),
histories AS (
    SELECT slug, tvl AS history FROM tvl_histories WHERE tvl IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
history_points AS (
    SELECT slug, place, make_timestamp(point.date * 1000000) AS point_time,
        point.total_liquidity_usd AS tvl
    FROM (
        SELECT slug, unnest(history) AS point, generate_subscripts(history, 1) AS place
        FROM histories
    )
    WHERE point.date IS NOT NULL AND isfinite(point.total_liquidity_usd)
),
history_days AS (
    SELECT slug, point_time::DATE AS day, point_time, tvl,
        count(*) OVER (PARTITION BY slug, point_time::DATE) AS n_points
    FROM history_points
    QUALIFY row_number() OVER (PARTITION BY slug, day ORDER BY point_time DESC, place DESC) = 1
),
chart_points AS (
    SELECT coin_id, epoch_ms(TRY_CAST(pair[1] AS BIGINT)) AS price_time, pair[2] AS price,
        make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM (SELECT coin_id, fetched_at, unnest(prices) AS pair FROM price_charts)
    WHERE isfinite(pair[1]) AND isfinite(pair[2])
),
winning_points AS (
    SELECT * FROM chart_points QUALIFY row_number() OVER (
        PARTITION BY coin_id, price_time ORDER BY fetched_at DESC, price DESC) = 1
),
closes AS (
    SELECT coin_id, price_time::DATE AS day, price FROM chart_points WHERE price > 0
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, day ORDER BY price_time DESC, fetched_at DESC, price DESC) = 1
),
coin_returns AS (
    SELECT a.coin_id, a.day, a.price / b.price - 1 AS r
    FROM closes a JOIN closes b ON a.coin_id = b.coin_id AND a.day = b.day + 1
),
profiled_returns AS (
    SELECT * FROM coin_returns WHERE day BETWEEN DATE '2022-03-12' - 29 AND DATE '2022-03-12'
    WINDOW coin AS (PARTITION BY coin_id)
    QUALIFY count(*) OVER coin = 30 AND min(r) OVER coin < max(r) OVER coin
),
screened_coins AS (
    SELECT gecko_id AS coin_id FROM category_leaders
    WHERE gecko_id <> '' AND ingestion_time = (SELECT max(ingestion_time) FROM cleaned)
    UNION VALUES ('bitcoin'), ('ethereum')
),

-- Documents ---------------------------------------------------------------------------------------
landed AS NOT MATERIALIZED (
    SELECT DISTINCT feed, document_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, body
    FROM (
        SELECT 'global_payloads', poll_id, fetched_at, body FROM global_payloads
        UNION ALL SELECT 'defi_payloads', poll_id, fetched_at, body FROM defi_payloads
        UNION ALL SELECT 'category_payloads', payload_id, fetched_at, body FROM category_payloads
        UNION ALL SELECT 'total_tvl_payloads', payload_id, fetched_at, body FROM total_tvl_payloads
        UNION ALL SELECT 'overview_payloads', payload_id, fetched_at, body FROM overview_payloads
        UNION ALL SELECT 'details of ' || category_id, 0, NULL, details FROM coin_categories
    ) feeds(feed, document_id, fetched_at, body)
),
-- Every value of every well-formed document, with the path that leads to it.
nodes AS NOT MATERIALIZED (
    SELECT * REPLACE (CASE WHEN isfinite(number) THEN number END AS number),
        CASE WHEN number = floor(number) THEN TRY_CAST(number AS BIGINT) END AS whole
    FROM (
        SELECT feed, document_id, fetched_at, n.id AS node, n.parent, n.key, n.type,
            regexp_replace(n.fullkey, '\[\d+\]', '[]', 'g') AS path, n.atom ->> '$' AS text,
            CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(text AS DOUBLE) END AS number,
            CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(TRY_CAST(text AS TIMESTAMPTZ))) END AS instant
        FROM landed, json_tree(CASE WHEN json_valid(body) THEN body END) n
    )
),
global_polls AS (
    SELECT document_id AS poll_id, fetched_at,
        make_timestamp(max(whole) FILTER (path = '$.data.updated_at') * 1000000) AS updated_at,
        max(whole) FILTER (path = '$.data.active_cryptocurrencies') AS active_cryptocurrencies,
        max(whole) FILTER (path = '$.data.markets') AS markets,
        max(number) FILTER (path = '$.data.total_market_cap.usd') AS usd
    FROM nodes WHERE feed = 'global_payloads' GROUP BY ALL HAVING updated_at IS NOT NULL
),
coin_shares AS (
    SELECT poll_id, updated_at, key AS coin, number AS share
    FROM (
        FROM nodes WHERE feed = 'global_payloads'
        QUALIFY parent = max(node)
            FILTER (path = '$.data.market_cap_percentage' AND type = 'OBJECT')
            OVER (PARTITION BY document_id)
    )
    JOIN global_polls ON poll_id = document_id
),
defi_polls AS (
    SELECT document_id AS poll_id, fetched_at,
        max(number) FILTER (path = '$.data.defi_dominance') AS defi_dominance,
        max(number) FILTER (path = '$.data.defi_market_cap') AS defi_market_cap,
        max(number) FILTER (path = '$.data.defi_to_eth_ratio') AS defi_to_eth_ratio,
        max(number) FILTER (path = '$.data.eth_market_cap') AS eth_market_cap,
        max(number) FILTER (path = '$.data.top_coin_defi_dominance') AS top_coin_defi_dominance,
        max(text) FILTER (path = '$.data.top_coin_name') AS top_coin_name,
        max(number) FILTER (path = '$.data.trading_volume_24h') AS trading_volume_24h
    FROM nodes WHERE feed = 'defi_payloads'
    GROUP BY ALL HAVING bool_or(path = '$.data' AND type = 'OBJECT')
),
-- The three market histories, each with its control figure and its headline figure.
market_histories AS (
    SELECT 'market_cap_share' AS history, poll_id, updated_at AS stamp, share AS control,
        coin AS measure, share AS headline
    FROM coin_shares
    UNION ALL
    SELECT 'market_totals', poll_id, updated_at, usd, 'usd', usd FROM global_polls
    UNION ALL
    SELECT 'defi_share', poll_id, fetched_at, round_even(defi_market_cap * 100, 0) / 100,
        'defi_dominance', round_even(defi_dominance * 100, 0) / 100
    FROM defi_polls
),
-- An element without any of the fields keeps its row.
category_elements AS (
    SELECT e.document_id AS payload_id, any_value(e.fetched_at) AS fetched_at, e.node AS place,
        max(f.text) FILTER (f.key = 'id') AS id,
        max(f.text) FILTER (f.key = 'name') AS category,
        max(f.number) FILTER (f.key = 'market_cap') AS market_cap,
        max(f.whole) FILTER (f.key = 'num_tokens') AS num_tokens,
        max(f.number) FILTER (f.key = 'volume') AS volume,
        max(f.instant) FILTER (f.key = 'last_updated') AS last_updated
    FROM (FROM nodes WHERE feed = 'category_payloads' AND path = '$.data[]') e
    LEFT JOIN (FROM nodes WHERE feed = 'category_payloads') f
        ON f.document_id = e.document_id AND f.parent = e.node
    GROUP BY e.document_id, e.node
),
total_tvl_points AS (
    SELECT document_id AS payload_id, fetched_at, place,
        make_timestamp(numbers[1]::BIGINT * 1000000)::DATE AS date,
        numbers[2] AS total_liquidity_usd
    FROM (
        SELECT document_id, fetched_at, generate_subscripts(points, 1) AS place, unnest([
            [
                CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
                FOR text IN json_extract_string(point, ['$.date', '$.totalLiquidityUSD'])
            ] FOR point IN points
        ]) AS numbers
        FROM (
            SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS points
            FROM landed WHERE feed = 'total_tvl_payloads'
        )
    )
),
newest_total_tvl AS (
    SELECT date, total_liquidity_usd FROM total_tvl_points
    QUALIFY rank() OVER (ORDER BY fetched_at DESC, payload_id DESC) = 1
),

-- Loads -------------------------------------------------------------------------------------------
snapshot_counts AS (
    SELECT ingestion_time, any_value(input_rows) - any_value(clean_rows) AS quarantined_rows,
        any_value(clean_rows) AS clean_rows, count(DISTINCT id) AS ranked_rows,
        count(id) AS chain_rows, count(DISTINCT native_chain) AS native_chains,
        count(DISTINCT category) AS categories, count(DISTINCT chain) AS listed_chains
    FROM (
        SELECT ingestion_time, count(*) AS input_rows,
            (SELECT count(*) FROM storable WHERE ingestion_time = c.ingestion_time) AS clean_rows
        FROM cleaned c GROUP BY ingestion_time
    )
    LEFT JOIN (FROM chain_rows SEMI JOIN storable USING (id, ingestion_time)) USING (ingestion_time)
    GROUP BY ingestion_time
)
