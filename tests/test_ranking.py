"""Test ranks and totals against brute force on data with segment skew, ties and duplicates."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc_nulls_last

from rankdrift.operators import sizing
from rankdrift.operators.measures import Ranking, Total
from rankdrift.operators.ranking import rank_segments, top_ranked, top_n_per_group
from tests.comparison import assert_rows
from tests.feeds import make_df

SCHEMA = "id INT, run INT, sector STRING, shelf STRING, size DOUBLE"
LARGEST = Ranking("largest", "sector", "size")
MEASURES = [
    LARGEST,
    Ranking("smallest", "sector", "size", largest_first=False),
    Total("sector_size", "sector", "size"),
    Ranking("on_shelf", "shelf", "size"),
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate rows skewed to one run and sector, half tied on size. Shelves are not skewed."""
    rng = random.Random(1)
    return [
        (
            row_id,
            rng.choices([1, 2], [9, 1])[0],
            rng.choices(["hot", "Hot", "", None], [12, 1, 1, 1])[0],
            str(row_id % 50),
            rng.choices(
                [250.0, None, 0.0, -0.0, rng.randint(-99, 999) / 2], [8, 1, 1, 1, 5]
            )[0],
        )
        for row_id in range(1_500)
    ]


def compute_expected_rows(rows: list[tuple], ordinal: bool) -> list[tuple]:
    measures_by_id = defaultdict(list)
    for measure in MEASURES:
        groups = defaultdict(dict)
        for row_id, run, sector, shelf, size in rows:
            groups[run, sector if measure.segment == "sector" else shelf][row_id] = size
        for (_, segment), sizes in groups.items():
            results = (
                {}
                if segment is None
                else compute_group_measure(measure, sizes, ordinal)
            )
            for row_id in sizes:
                measures_by_id[row_id].append(results.get(row_id))
    return [(*row, *measures_by_id[row[0]]) for row in rows]


def compute_group_measure(measure: Ranking | Total, sizes: dict, ordinal: bool) -> dict:
    non_null_sizes = {
        row_id: size for row_id, size in sizes.items() if size is not None
    }
    if isinstance(measure, Total):
        return dict.fromkeys(sizes, float(sum(non_null_sizes.values())))
    distinct_sizes = sorted(set(non_null_sizes.values()), reverse=measure.largest_first)
    dense_ranks = {
        row_id: distinct_sizes.index(size) + 1
        for row_id, size in non_null_sizes.items()
    }
    sorted_ids = sorted(
        sizes, key=lambda row_id: (dense_ranks.get(row_id, len(sizes) + 1), row_id)
    )
    return (
        {row_id: rank for rank, row_id in enumerate(sorted_ids, 1)}
        if ordinal
        else dense_ranks
    )


@pytest.mark.parametrize("ordinal", [False, True], ids=["dense", "ordinal"])
def test_measures_match_brute_force(spark, rows, either_size, ordinal):
    input_df = make_df(spark, rows + rows[::3] + [rows[0]] * 700, SCHEMA)
    ranked_df = rank_segments(
        input_df, MEASURES, scope="run", key=["id"], ordinal=ordinal, repeats=True
    )
    assert_rows(ranked_df, compute_expected_rows(rows, ordinal))


def test_ties_can_span_multiple_range_buckets(spark, rows, as_if_large, configure):
    configure({sizing.TASK_ROWS_CONF: 100})
    ranked_df = rank_segments(
        make_df(spark, rows, SCHEMA), MEASURES, scope="run", key=["id"]
    )
    assert_rows(ranked_df, compute_expected_rows(rows, ordinal=False))


def test_only_skewed_segment_and_run_are_split(spark, rows, as_if_large):
    skewed_segments = sizing.find_skewed_segments(
        make_df(spark, rows, SCHEMA), "run", ["sector", "shelf"]
    )
    assert skewed_segments == {
        "sector": (sum(sector is not None for _, _, sector, _, _ in rows), 1, 1)
    }


@pytest.mark.parametrize("sector", ["hot", None])
def test_heavily_duplicated_row_is_deduplicated_before_shuffle(
    spark, as_if_large, capsys, sector
):
    duplicates_df = make_df(spark, [(1, 1, sector, None, 5.0)] * 3_000, SCHEMA)
    ranked_df = rank_segments(
        duplicates_df, [LARGEST], scope="run", key=["id"], repeats=True
    )
    assert_rows(ranked_df.select("id", "largest"), [(1, 1 if sector else None)])
    ranked_df.explain()
    plan_above_scan = capsys.readouterr().out.rpartition("LocalTableScan")[0]
    assert "partial_first" in plan_above_scan.rpartition("Exchange")[2]


def test_skewed_group_is_ranked_across_multiple_tasks(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    tied_df = make_df(
        spark, [(row_id, 1, "hot", None, 5.0) for row_id in range(6_000)], SCHEMA
    )
    ranked_df = rank_segments(tied_df, [LARGEST], scope="run", key=["id"])
    assert_rows(ranked_df.groupBy("largest").count(), [(1, 6_000)])
    # Each task writes the range buckets it ranked to its own file.
    assert (
        max(pq.read_metadata(file).num_rows for file in ranked_df.inputFiles()) < 1_500
    )


@pytest.mark.parametrize("count", [2, 200])
def test_top_ranked_keeps_all_ties(spark, rows, either_size, count):
    top_df = top_ranked(
        make_df(spark, rows * 2, SCHEMA), LARGEST, count, scope="run", key=["id"]
    )
    ranked_rows = [row[:6] for row in compute_expected_rows(rows, ordinal=False)]
    assert_rows(top_df, [row for row in ranked_rows if row[5] and row[5] <= count])


def test_top_n_per_group_numbers_each_group_from_one(spark):
    df = make_df(
        spark, [("a", 1), ("a", None), ("a", 3), ("b", None)], "name STRING, size INT"
    )
    top_df = top_n_per_group(df, ["name"], [desc_nulls_last("size")], 2)
    assert_rows(top_df, [("a", 3, 1), ("a", 1, 2), ("b", None, 1)])
