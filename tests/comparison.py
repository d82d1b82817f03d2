"""Helpers for comparing a DataFrame with a DuckDB query or expected rows, ignoring row order."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rankdrift.plain_sql import prepend_shared_definitions

JSON_COLUMNS = {"chain_tvls"}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over views of the Parquet files and directories in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def load_profiled_returns(data_dir: str) -> pd.DataFrame:
    """Load the 30 daily returns of each profiled coin, pivoted to one column per coin."""
    returns = run_sql(
        prepend_shared_definitions("FROM profiled_returns"), data_dir
    ).to_pandas()
    return returns.pivot(index="day", columns="coin_id", values="r")


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples. Timestamps are naive UTC regardless of the local time zone."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    columns = [
        [_normalize_value(value, name in JSON_COLUMNS) for value in column.to_pylist()]
        for name, column in zip(table.column_names, table.columns)
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _normalize_value(value, is_json: bool):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if is_json and isinstance(value, str):
        return sorted(json.loads(value, parse_int=float).items())
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        _round_for_sorting(value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        _round_for_sorting(value) for value in row if isinstance(value, float)
    ]


def _round_for_sorting(value):
    if isinstance(value, (list, tuple)):
        return [_round_for_sorting(element) for element in value]
    return f"{value + 0.0:.6e}" if isinstance(value, float) else value


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
