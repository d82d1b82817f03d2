"""DataFrame utilities shared by the LLM operators."""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from rankdrift.runtime import checkpoint

Texts = list[str | None]

# Approximate bytes of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 2**20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64
# Bloom filter size in 64-bit words: 8 MiB, regardless of the number of documents.
_BITMAP_WORDS = 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, **options: str) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and have Spark clean up upstream shuffle files.

    A multi-step operator then only needs disk space for its largest step. A checkpointed aggregate
    also enters a join as a plain table, which lets adaptive query execution split skewed keys.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(rows, **options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def document_key() -> Column:
    """Return a sortable key that identifies documents even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def split_by_bloom_filter(
    rows: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by whether ``document`` is possibly in ``lookup_keys`` or definitely not.

    Uses a fixed-size broadcast Bloom filter, so the second DataFrame can skip a join and its
    shuffle. The false positive rate grows with the number of lookup keys.
    """
    bit_index = pmod(xxhash64("document"), 64 * _BITMAP_WORDS)
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = broadcast(
        lookup_keys.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
    )
    is_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")


def packed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return _select_columns(rows, {"row": struct("*"), **columns})


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore :func:`packed` columns and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return _select_columns(rows, columns | results)


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column."""
    packed_rows = packed(rows, result=result)
    field_names = packed_rows.schema["result"].dataType.names
    return unpack_rows(
        packed_rows, **{name: col("result")[name] for name in field_names}
    )


def map_texts(
    mapper_factory: Callable[[], Callable[[Texts], pa.Array]],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per ``text`` in chunks, using a per-task function from ``mapper_factory``.

    Invalid UTF-8 bytes are decoded as replacement characters. Arrow batches are allocated off-heap,
    so a small batch size limit is set on the session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in map(mapper_factory(), _iter_text_chunks(batches, chunk_bytes)):
            yield result
            pa.default_memory_pool().release_unused()
        # Python workers are reused across tasks, so free this task's caches now.
        gc.collect()
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic; the flag stops a filter on its result from evaluating it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(
        col("text").cast("binary")
    )


def _iter_text_chunks(batches: Iterator[pa.Array], chunk_bytes: int) -> Iterator[Texts]:
    chunk, size = [], 0
    for text in (value.as_py() for batch in batches for value in batch):
        chunk.append(None if text is None else text.decode(errors="replace"))
        size += len(text or b"") + _ROW_BYTES
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _select_columns(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    # Rename last, so that an input column reference cannot resolve to a lateral column alias.
    aliased = (column.alias(f"_{n}") for n, column in enumerate(columns.values()))
    return rows.select(*aliased).toDF(*columns)
