"""Job runtime utilities: shared storage, checkpointing, concurrent actions and retries."""

import logging
import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Retry a failed run up to five times, waiting long enough for per-minute rate limits to reset.
MAX_RETRIES = 5
RETRY_DELAY_SECONDS = 65

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Falls back to a temporary directory in local mode; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankdrift-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory so that the result survives executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet allows downstream column pruning and gives the
    optimizer accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    checkpoint_dir = resolve_output_dir(spark, None, "checkpoint")
    rows.write.options(**options).parquet(checkpoint_dir)
    return spark.read.schema(rows.schema).parquet(checkpoint_dir)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_with_retries(
    job: Callable[[], T],
    retries: int = MAX_RETRIES,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> T:
    """Run an idempotent ``job``, retrying on failure. An error on the final attempt propagates."""
    for retries_left in range(retries, 0, -1):
        try:
            return job()
        except Exception as error:
            log.warning("The run failed, %d retries left: %s", retries_left, error)
            time.sleep(pause_seconds)
    return job()
