"""A Parquet-backed warehouse with the following layout::

    <root>/<table>/batch=<id>/period=<day, month or "all">/part-*.parquet
    <root>/_runs/<number>.json

The table definition sets the partition granularity. Each committed run writes a manifest to
``_runs`` listing the active batches and days. Data files are never modified or deleted, so a job
can read a table while overwriting it, and in-flight queries see a consistent snapshot. As a
consequence, reading the Parquet files directly would also return superseded and uncommitted rows.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, isnull, substring
from pyspark.sql.types import StructType

from rankdrift.files import SharedPath
from rankdrift.runtime import resolve_output_dir
from rankdrift.sinks.table import Table
from rankdrift.sinks.warehouse import (
    Batch,
    Change,
    Days,
    Warehouse,
    observe_write_metrics,
)

# Maps each batch ID of a table to its active "days" and the days "replaced" by later runs.
TableManifest = dict[str, dict[str, list[str]]]

# Length of the ISO date prefix used as the partition value, e.g. 2022-03 for a month.
_PERIOD_LENGTHS = {"day": 10, "month": 7}
_ALL_DAYS = "all"
_PARTITION_SCHEMA = (
    StructType().add("day", "date").add("batch", "string").add("period", "string")
)


class ParquetWarehouse(Warehouse):
    """Stores tables as Parquet on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or create a new one in the shared directory."""
        super().__init__(spark)
        self.root = SharedPath(spark, resolve_output_dir(spark, root, "warehouse"))
        self._publishing = threading.Lock()
        self._last_seen: tuple[int, dict[str, TableManifest]] = (0, {})

    def read(self, table: Table, days: Days = None) -> DataFrame:
        manifest = self._holdings(table)
        requested_days = None if days is None else {day.isoformat() for day in days}
        if requested_days is not None:
            manifest = {
                id_: entry
                for id_, entry in manifest.items()
                if requested_days & set(entry["days"])
            }
        if not manifest:
            return table.empty(self.spark)
        df = self._scan(table, manifest)
        if requested_days is not None:
            periods = {
                _ALL_DAYS,
                *(day[: _PERIOD_LENGTHS[table.split_by]] for day in requested_days),
            }
            df = df.filter(col("period").isin(periods) & col("day").isin(*days))
        replaced_keys = [
            f"{id_}/{day}"
            for id_, entry in manifest.items()
            for day in entry["replaced"]
        ]
        if replaced_keys:
            df = df.filter(~concat_ws("/", "batch", "day").isin(replaced_keys))
        return df.drop(*_PARTITION_SCHEMA.names)

    def is_empty(self, table: Table) -> bool:
        return not self._holdings(table)

    def stored_days(self, table: Table) -> list[date]:
        days = {
            day for entry in self._holdings(table).values() for day in entry["days"]
        }
        return sorted(map(date.fromisoformat, days))

    def write_batch(self, table: Table, df: DataFrame) -> Batch:
        batch_id = uuid.uuid4().hex
        batch_dir = self._folder(table, batch_id)
        output_df = df.withColumn("day", table.day)
        if not table.timed_by:
            output_df, observation = observe_write_metrics(output_df)
            output_df.write.parquet(f"{batch_dir}/period={_ALL_DAYS}")
        else:
            # Rebalance to coalesce small days into few files and split large days across many.
            output_df = (
                output_df
                if table.in_arrival_order
                else output_df.hint("rebalance", "day")
            )
            period = substring(
                col("day").cast("string"), 1, _PERIOD_LENGTHS[table.split_by]
            )
            output_df, observation = observe_write_metrics(
                output_df.withColumn("period", period)
            )
            output_df.write.partitionBy("period").parquet(batch_dir)
        return Batch.of(batch_id, observation)

    def read_batch(self, table: Table, batch: Batch) -> DataFrame:
        if not batch.rows:
            return table.empty(self.spark)
        return self._scan(table, [batch.id]).drop(*_PARTITION_SCHEMA.names)

    def publish(self, changes: Sequence[Change]) -> None:
        with self._publishing:
            run_number, previous_manifests = self._last_run()
            manifests = dict(previous_manifests)
            for change in changes:
                manifests[change.table.name] = _apply_change(
                    change, manifests.get(change.table.name, {})
                )
            commit = {
                "run": run_number + 1,
                "completed_at": datetime.now(timezone.utc).isoformat(),
                "rows_written": {
                    change.table.name: change.batch.rows for change in changes
                },
                "tables": manifests,
            }
            self._run_file(run_number + 1).create_text(json.dumps(commit))

    def runs(self) -> DataFrame:
        """Return the run history: ``run``, ``completed_at``, ``table_name``, ``rows_written``."""
        schema = "run BIGINT, completed_at TIMESTAMP, rows_written MAP<STRING, BIGINT>"
        paths = [f"{self.root}/_runs/*.json"] if self._last_run()[0] else []
        row_counts = explode("rows_written").alias("table_name", "rows_written")
        return self.spark.read.json(paths, schema).select(
            "run", "completed_at", row_counts
        )

    def compact(self, table: Table, max_batches: int = 1) -> None:
        """Compact all fragmented days into one batch if any day spans more than ``max_batches``.

        Compaction runs as a regular load.
        """
        manifest = self._holdings(table)
        batches_per_day = Counter(
            day for entry in manifest.values() for day in entry["days"]
        )
        if max(batches_per_day.values(), default=len(manifest)) > max_batches:
            fragmented_days = [
                date.fromisoformat(day)
                for day, count in batches_per_day.items()
                if count > 1
            ]
            days = fragmented_days if table.timed_by else None
            with self.load() as load:
                load.replace(table, self.read(table, days), days)

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded or uncommitted batch directories for a retention policy to expire.

        Nothing is deleted here, since a running load or an older query may still need them.
        """
        active_dirs = {f"batch={batch_id}" for batch_id in self._holdings(table)}
        table_dir = self.root / table.name
        return [
            str(table_dir / name)
            for name in table_dir.names("batch=*")
            if name not in active_dirs
        ]

    def _folder(self, table: Table, batch_id: str) -> str:
        return f"{self.root}/{table.name}/batch={batch_id}"

    def _scan(self, table: Table, batch_ids: Iterable[str]) -> DataFrame:
        schema = StructType([*table.schema, *_PARTITION_SCHEMA])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(
            *(self._folder(table, batch_id) for batch_id in batch_ids)
        )

    def _holdings(self, table: Table) -> TableManifest:
        return self._last_run()[1].get(table.name, {})

    def _last_run(self) -> tuple[int, dict[str, TableManifest]]:
        """Return the latest committed run number and the table manifests as of that run."""
        cached_run_number, manifests = self._last_seen
        run_number = cached_run_number or int(
            (self.root / "_runs").last_name("*.json", "0").removesuffix(".json")
        )
        while self._run_file(run_number + 1).exists():
            run_number += 1
        if run_number > cached_run_number:
            manifests = json.loads(self._run_file(run_number).read_text())["tables"]
            self._last_seen = run_number, manifests
        return run_number, manifests

    def _run_file(self, run_number: int) -> SharedPath:
        return self.root / "_runs" / f"{run_number:08d}.json"


class PinnedWarehouse(ParquetWarehouse):
    """A reader pinned to the current snapshot of a warehouse, unaffected by later loads."""

    def __init__(self, warehouse: ParquetWarehouse):
        super().__init__(warehouse.spark, str(warehouse.root))
        self._last_seen = warehouse._last_run()

    def read_replaced(self, change: Change) -> DataFrame:
        """Return the rows that a change in the next run removes from its table."""
        replaced_df = self.read(change.table, change.replaces)
        manifest = self._holdings(change.table)
        if change.replaces and (
            dropped_batch_ids := manifest.keys()
            - _apply_change(change, manifest).keys()
        ):
            # Replacing a batch's last active day also removes its rows with a null timestamp.
            null_period_df = self._scan(change.table, dropped_batch_ids).filter(
                isnull("period")
            )
            return replaced_df.union(null_period_df.drop(*_PARTITION_SCHEMA.names))
        return replaced_df

    def _last_run(self) -> tuple[int, dict[str, TableManifest]]:
        return self._last_seen


def _apply_change(change: Change, manifest: TableManifest) -> TableManifest:
    """Return a new table manifest with ``change`` applied."""
    new_manifest: TableManifest = {}
    if change.replaces is not None:
        days_to_replace = {day.isoformat() for day in change.replaces}
        for batch_id, entry in manifest.items():
            replaced_days = days_to_replace & set(entry["days"])
            active_days = [day for day in entry["days"] if day not in replaced_days]
            if active_days or not replaced_days:
                new_manifest[batch_id] = {
                    "days": active_days,
                    "replaced": entry["replaced"] + sorted(replaced_days),
                }
    if change.batch.rows:
        new_manifest[change.batch.id] = {
            "days": list(map(str, change.batch.days)),
            "replaced": [],
        }
    return new_manifest
