"""Test guarantees shared by both warehouses: atomic runs, idempotent replays, per-day updates."""

from pathlib import Path

import pytest

from rankdrift.files import SharedPath
from rankdrift.sinks.parquet import ParquetWarehouse
from rankdrift.sinks.table import Table
from tests.comparison import assert_rows
from tests.feeds import march_time, make_df, march_date
from tests.odd_rows import TEXTS

READINGS = Table(
    "readings", "n BIGINT, taken TIMESTAMP", delivery=("n",), timed_by="taken"
)
NOTES = Table("notes", "text STRING, tags ARRAY<STRING>, amount DOUBLE")


@pytest.fixture
def readings(spark):
    return lambda *rows: make_df(spark, rows, READINGS.columns)


def test_conform_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="lack taken"):
        READINGS.conform(make_df(spark, [(1,)], "n BIGINT"))


def test_small_load_supports_partition_pruning_by_day(spark, target, readings):
    warehouse = ParquetWarehouse(spark, target)
    with warehouse.load() as load:
        load.append(READINGS, readings((1, march_time(1)), (2, march_time(2))))
    (pruned_file,) = Path(target).glob("readings/*/period=2022-03-02/*.parquet")
    pruned_file.write_text("corrupted for the test, so that reading it would fail")
    assert_rows(warehouse.read(READINGS, [march_date(1)]), [(1, march_time(1))])


def test_compaction_rewrites_only_fragmented_partitions(spark, target, readings):
    warehouse = ParquetWarehouse(spark, target)
    assert_rows(warehouse.runs(), [])
    rows = [(1, march_time(1)), (2, march_time(2)), (3, march_time(2))]
    for row in rows:
        with warehouse.load() as load:
            load.append(READINGS, readings(row))
    pre_compaction_df = warehouse.read(READINGS)
    assert warehouse.unused_folders(READINGS) == []

    for _ in range(2):
        warehouse.compact(READINGS)
    assert len(warehouse.unused_folders(READINGS)) == 2
    assert_rows(pre_compaction_df, rows)
    assert_rows(warehouse.read(READINGS), rows)
    runs_df = warehouse.runs().dropna().select("run", "rows_written")
    assert_rows(runs_df, [(1, 1), (2, 1), (3, 1), (4, 2)])


def test_deleting_old_run_record_does_not_lose_data(spark, target, readings):
    for reading_id in (1, 2, 3):
        with ParquetWarehouse(spark, target).load() as load:
            load.append(READINGS, readings((reading_id, march_time(1))))
    min(Path(target).glob("_runs/*.json")).unlink()
    assert ParquetWarehouse(spark, target).read(READINGS).count() == 3


def test_run_record_is_never_overwritten(spark, target):
    record_path = SharedPath(spark, target) / "run.json"
    record_path.create_text("first")
    with pytest.raises(FileExistsError):
        record_path.create_text("second")
    assert record_path.read_text() == "first"
