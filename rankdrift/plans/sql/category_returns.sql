SELECT category, day, mcap, filled, mcap / nullif(previous, 0) - 1 AS daily_return,
    NOT bool_or(previous IS NULL OR previous = 0 AND mcap = 0) OVER (PARTITION BY day) AS complete
FROM category_panel
