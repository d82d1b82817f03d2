SELECT slug, day, point_time, tvl, n_points FROM history_days
