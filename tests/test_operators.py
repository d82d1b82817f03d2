"""Test join, reshape, time series and graph operators against brute-force results."""

import random
from datetime import timedelta

import pandas as pd

from rankdrift.operators import latest, series
from rankdrift.operators.components import with_connected_component
from rankdrift.operators.joins import asof_join
from rankdrift.operators.reshape import union_by_name
from rankdrift.operators.tiles import complete_grid
from tests.comparison import assert_rows, collect_sorted_rows
from tests.feeds import march_time, make_df, march_date


def test_asof_join_matches_latest_record_within_tolerance(spark, either_size):
    rng = random.Random(1)
    tolerance = timedelta(hours=5)
    keys = ["hot"] * 5 + ["a", "b", "", None]
    right_rows = [
        (
            rng.choice(keys),
            march_time(13, hours=rng.randrange(60), microseconds=rng.randint(-1, 1)),
            n,
        )
        for n in range(120)
    ]
    left_rows = [
        (n, rng.choice([*keys, "c"]), march_time(13, hours=rng.randrange(70)))
        for n in range(300)
    ]

    def find_asof_match(key, time):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and time - tolerance <= row[1] <= time
        ]
        return max(candidates) if candidates and key is not None else (None, None)

    joined_df = asof_join(
        make_df(spark, left_rows * 2, "n INT, key STRING, asked TIMESTAMP"),
        make_df(spark, right_rows, "key STRING, seen TIMESTAMP, value INT"),
        key="key",
        time="seen",
        at="asked",
        tolerance=tolerance,
    )
    assert_rows(
        joined_df,
        [(key, time, n, *find_asof_match(key, time)) for n, key, time in left_rows],
    )


def test_latest_per_key_preserves_nulls(spark):
    rows = [("a", 1, 9, "old"), ("a", 2, 1, "lower"), ("a", 2, 2, None)]
    df = make_df(spark, rows, "key STRING, time INT, serial INT, text STRING")
    assert_rows(latest.latest_per_key(df, ["key"], ["time", "serial"]), [rows[2]])


def test_day_over_day_compares_across_missing_day(spark):
    rows = [
        ("a", march_time(1), 1),
        ("b", march_time(1), 2),
        ("b", march_time(3), 9),
        ("a", march_time(3, hours=1), 3),
    ]
    df = make_df(spark, rows * 2, "key STRING, time TIMESTAMP, value INT")
    paired_df = latest.day_over_day(df, df, "time", ["key"], "value")
    assert_rows(paired_df, [(march_date(3), "a", 1, 3), (march_date(3), "b", 2, None)])


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    dfs = [
        make_df(spark, [(1, 2)] * 2, "a INT, b INT"),
        make_df(spark, [(3,)], "b INT"),
    ]
    assert_rows(union_by_name(dfs), [(1, 2), (1, 2), (None, 3)])


def test_complete_grid_fills_missing_cells_across_tiles(spark):
    cells = {(n % 7, f"k{n % 5}"): n for n in range(12)}
    df = make_df(
        spark, [(*cell, n) for cell, n in cells.items()], "t INT, key STRING, value INT"
    )
    expected = [
        (t, f"k{k}", cells.get((t, f"k{k}"))) for t in range(7) for k in range(5)
    ]
    assert_rows(complete_grid(df, "t", "key", block_keys=2), expected)


def test_correlations_across_tiles_match_pandas(spark):
    rng = random.Random(1)
    rows = [
        (key, march_date(d), rng.random())
        for key in "abcde"
        for d in rng.sample(range(20), 12)
    ]
    rows += [("flat", march_date(day), 0.1) for day in range(20)] + [
        ("unknown", march_date(1), None)
    ]
    returns_df = make_df(spark, rows, "key STRING, day DATE, daily_return DOUBLE")

    panel = pd.DataFrame(rows).pivot(index=1, columns=0, values=2)
    corr_matrix = panel.corr().astype(object).where(pd.notna, None)
    pairs = [(a, b) for a in panel for b in panel if a > b]
    expected = [
        (a, b, len(panel[[a, b]].dropna()), corr_matrix[a][b]) for a, b in pairs
    ]
    keys_df = returns_df.select("key").distinct()
    assert_rows(
        series.correlation_matrix(returns_df, keys_df, ("a", "b"), block_keys=3),
        expected,
    )


def test_exactly_one_chunk_of_edges_forms_one_component(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edges_df = make_df(spark, [(n, n + 1) for n in range(50)], "a BIGINT, b BIGINT")
    components_df = with_connected_component(
        spark.range(51), "id", edges_df, chunk_links=50
    )
    assert components_df.select("component").distinct().count() == 1


def test_connected_components_handle_long_chains_and_hubs(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    chain = [f"chain{n}" for n in range(400)]
    spokes = [f"spoke{n}" for n in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, "") for spoke in spokes),
        ("loop", "loop"),
    ]
    components = [chain, ["", *spokes], ["loop"], ["alone"]]
    nodes_df = make_df(
        spark,
        [(node,) for component in components for node in component],
        "node STRING",
    )

    edges_df = make_df(spark, edges * 2, "a STRING, b STRING")
    labels = dict(
        collect_sorted_rows(
            with_connected_component(nodes_df, "node", edges_df, chunk_links=100)
        )
    )
    for component in components:
        (label,) = {labels[node] for node in component}
        assert label in component
