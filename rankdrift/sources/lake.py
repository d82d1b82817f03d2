"""Data lake of raw protocol payloads, from which every table can be rebuilt::

    <lake_dir>/snapshot=<epoch microseconds>/part-*.txt

Each file is one JSON array of records in the provider's format. Large snapshots are split across
several files because each array is read by a single task.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    xxhash64,
)

from rankdrift.files import SharedPath
from rankdrift.functions.numbers import nullify_non_finite, finite_values
from rankdrift.operators.copies import except_all_by_key
from rankdrift.sources.feeds import PROTOCOL_RECORD_SCHEMA, PROTOCOL_SNAPSHOTS

TARGET_FILE_BYTES = 32 * 2**20

# Shuffle buckets per snapshot, so that a snapshot can be split even if one task read all of it.
_SNAPSHOT_PARTS = 4


def land_snapshots(
    raw_df: DataFrame, lake_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Idempotently append the raw protocol rows that are not yet in the lake.

    NaN and infinity are written as null because JSON cannot represent them.
    """
    if SharedPath(raw_df.sparkSession, lake_dir).last_name("snapshot=*", ""):
        times_df = raw_df.select("ingestion_time").distinct()
        # The broadcast has one row per run, and also prunes other snapshots' partitions.
        existing_df = read_lake(raw_df.sparkSession, lake_dir).join(
            broadcast(times_df), "ingestion_time"
        )
        raw_df = except_all_by_key(raw_df, existing_df, PROTOCOL_SNAPSHOTS.key)
    json_safe_columns = nullify_non_finite(raw_df.schema) | {
        "chain_tvls": finite_values("chain_tvls")
    }
    record = to_json(
        struct(*(name for name in raw_df.columns if name != "ingestion_time"))
    )

    def build_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragments = chain.from_iterable(map(_concat_records_by_snapshot, batches))
        for snapshot, group in groupby(fragments, itemgetter(0)):
            for array in _chunk_json_arrays(map(itemgetter(1), group), file_bytes):
                yield pa.record_batch(
                    {"snapshot": [snapshot], "value": pa.array([array], "utf8")}
                )

    # Sorting and writing buffer all of a task's records, which take many times their Parquet size.
    # Rebalancing sizes tasks by actual record size and leaves each task few snapshots to write.
    snapshot = unix_micros("ingestion_time").alias("snapshot")
    salt = pmod(xxhash64("id"), _SNAPSHOT_PARTS).alias("part")
    (
        raw_df.withColumns(json_safe_columns)
        .select(snapshot, salt, record.alias("record"))
        .hint("rebalance", "snapshot", "part")
        .drop("part")
        .sortWithinPartitions("snapshot")
        .mapInArrow(build_json_arrays, "snapshot BIGINT, value STRING")
        .write.mode("append")
        .partitionBy("snapshot")
        .option("maxRecordsPerFile", 1)
        .text(lake_dir)
    )


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the lake in the protocol feed's schema, with the snapshot time as ``ingestion_time``."""
    schema = f"{PROTOCOL_RECORD_SCHEMA}, snapshot BIGINT"
    records_df = spark.read.json(lake_dir, schema, multiLine=True, mode="FAILFAST")
    return records_df.withColumn("ingestion_time", timestamp_micros("snapshot")).drop(
        "snapshot"
    )


def _concat_records_by_snapshot(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Return (snapshot, comma-joined records) pairs for a batch sorted by snapshot."""
    runs = pc.run_end_encode(batch["snapshot"])
    records = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["record"])
    joined = pc.binary_join(records.cast(pa.list_(pa.binary())), b",")
    return zip(runs.values.to_pylist(), joined.to_pylist())


def _chunk_json_arrays(fragments: Iterator[bytes], file_bytes: int) -> Iterator[bytes]:
    buffer, buffered_bytes = [], 0
    for fragment in fragments:
        buffer.append(fragment)
        buffered_bytes += len(fragment)
        if buffered_bytes >= file_bytes:
            yield b"[%b]" % b",".join(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield b"[%b]" % b",".join(buffer)
