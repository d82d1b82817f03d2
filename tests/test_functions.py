"""Tests for column expressions on edge cases where Spark's defaults give misleading results."""

import random
from datetime import date, datetime, timedelta
from math import fsum, inf, nan

import pytest
from pyspark.sql.functions import lit, to_json

from rankdrift.functions import numbers, statistics, times
from rankdrift.functions.json_text import parse_json
from tests.comparison import collect_sorted_rows
from tests.feeds import march_time, make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) cases."""

    def assert_cases(column_fn, input_type: str, cases: list[tuple]) -> None:
        input_df = make_df(
            spark, enumerate(value for value, _ in cases), f"n INT, x {input_type}"
        )
        results = sorted(collect_sorted_rows(input_df.select("n", column_fn("x"))))
        assert [result for _, result in results] == [expected for _, expected in cases]

    return assert_cases


def make_null_cases(*values) -> list[tuple]:
    return [(value, None) for value in values]


def test_finite(check):
    check(
        numbers.finite,
        "DOUBLE",
        [(0.0, 0.0), (-1e308, -1e308), *make_null_cases(nan, inf, -inf, None)],
    )


def test_finite_values_keeps_every_key(check):
    invalid_cases = [
        ({"a": 1.0, "b": value}, [("a", 1.0), ("b", None)])
        for value in (nan, inf, -inf, None)
    ]
    check(
        numbers.finite_values,
        "MAP<STRING, DOUBLE>",
        [*invalid_cases, ({}, []), (None, None)],
    )


def test_safe_divide_returns_null_instead_of_raising(check):
    cases = [(4.0, 2.5e9), *make_null_cases(0.0, -0.0, 1e-300, None)]
    check(lambda x: numbers.safe_divide(lit(1e10), x), "DOUBLE", cases)


def test_round_to_cents_scales_then_rounds_half_to_even(check):
    cases = [(0.125, 0.12), (0.545, 0.55), (1.015, 1.01), (2.665, 2.66), (2.675, 2.68)]
    check(numbers.round_to_cents, "DOUBLE", cases)


def test_parse_number_accepts_only_decimal_strings(check):
    invalid_cases = make_null_cases(
        "", "1d", "0x1p3", "1,5", "NaN", "Infinity", "1e999", "true", None
    )
    check(
        numbers.parse_number,
        "STRING",
        [("-1.5", -1.5), (".5", 0.5), ("2E3", 2000.0), *invalid_cases],
    )


def test_parse_whole_preserves_integer_precision(check):
    cases = [("12.0", 12), ("1.2e1", 12), ("9007199254740993", 9007199254740993)]
    check(
        numbers.parse_whole, "STRING", [*cases, *make_null_cases("12.5", "1e30", "x")]
    )


def test_parse_digits_requires_ascii_without_sign_or_whitespace(check):
    invalid_cases = make_null_cases("", "-1", "+1", " 1", "1\n", "1.0", "٣", "9" * 19)
    check(
        numbers.parse_digits,
        "STRING",
        [("007", 7), ("9" * 18, 10**18 - 1), *invalid_cases],
    )


def test_total_is_independent_of_row_order(spark):
    rng = random.Random(1)
    values = [round(rng.lognormvariate(12, 4), 2) for _ in range(500)]
    rows = [
        (ordering, value)
        for ordering in range(20)
        for value in rng.sample(values, len(values))
    ]
    totals_df = (
        make_df(spark, rows, "ordering INT, x DOUBLE")
        .groupBy("ordering")
        .agg(numbers.total("x"))
    )
    assert {value for _, value in collect_sorted_rows(totals_df)} == {fsum(values)}


def test_total_of_nulls_is_zero(spark):
    assert collect_sorted_rows(
        make_df(spark, [(None,)], "x DOUBLE").agg(numbers.total("x"))
    ) == [(0.0,)]


def test_date_and_time_extraction_uses_utc(check):
    end_of_day = march_time(14, microseconds=-1)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    day_cases = [(march_time(13), date(2022, 3, 13)), (end_of_day, date(2022, 3, 13))]
    check(times.utc_day, "TIMESTAMP", [*day_cases, (before_epoch, date(1969, 12, 31))])
    check(times.utc_hour, "TIMESTAMP", [(end_of_day, march_time(13, hours=23))])
    time_cases = [
        (end_of_day, "23:59:59.999999"),
        (march_time(13, hours=7, seconds=309), "07:05:09.000000"),
    ]
    check(times.utc_time_of_day, "TIMESTAMP", time_cases)


def test_subtract_duration_ignores_daylight_saving(check):
    check(
        lambda x: times.subtract_duration(x, timedelta(days=2)),
        "TIMESTAMP",
        [(march_time(14), march_time(12))],
    )


def test_out_of_range_epoch_times_are_null(check):
    check(
        times.from_epoch_seconds,
        "BIGINT",
        [(1646092800, march_time(1)), *make_null_cases(2**62)],
    )
    cases = [
        (1646092800001.0, march_time(1, milliseconds=1)),
        *make_null_cases(nan, inf, -1e30),
    ]
    check(times.from_epoch_millis, "DOUBLE", cases)


def test_parse_instant_requires_utc_offset(check):
    cases = [
        ("2022-03-01T08:00:00.123+08:00", march_time(1, milliseconds=123)),
        ("2022-03-01T00:30Z", march_time(1, minutes=30)),
        ("2022-02-28T22:00:00,5-0200", march_time(1, milliseconds=500)),
        *make_null_cases(
            "2022-03-01T00:00:00", "2022-03-01", "2022-02-30T00:00:00Z", "now"
        ),
    ]
    check(times.parse_instant, "STRING", cases)


def test_parse_json_requires_exactly_one_value(check):
    # These malformed documents are synthetic test data.
    invalid_cases = make_null_cases(
        "", '{"a":1', '{"a":1}<html>', '{"a":1}{"a":2}', "1,2", "{'a':1}", "1]", None
    )
    cases = [(' {"a": [1]}\n', '{"a":[1]}'), *invalid_cases]
    check(lambda x: to_json(parse_json(x)), "STRING", cases)


def test_constant_series_has_null_correlation_and_slope(spark):
    rows = [("flat", 0.1, float(n)) for n in range(3)]
    rows += [("line", n, 1.0 - 2 * n) for n in range(3)]
    pairs_df = make_df(
        spark, [*rows, ("single", 1.0, 1.0)], "name STRING, x DOUBLE, y DOUBLE"
    )
    stats_df = pairs_df.groupBy("name").agg(
        statistics.pearson("x", "y"), statistics.slope("y", "x")
    )
    expected_line = ("line", pytest.approx(-1), pytest.approx(-2))
    assert collect_sorted_rows(stats_df) == [
        ("flat", None, None),
        expected_line,
        ("single", None, None),
    ]
