"""Match URLs against allow and block rules using a sort-merge range join.

With its host labels reversed, ``www.example.org/en/1`` has the key ``org.example.www.?/en/1``. All
keys prefixed by a rule's key form an interval in sort order, and these intervals are either nested
or disjoint. URLs and rules are partitioned into the same key ranges and sorted together, and one
sweep per range tracks the open intervals on a stack. Neither side is broadcast or held in memory.

The key of a rule without a path, ``org.example.``, already matches subdomains by prefix. That of a
rule with a path, ``org.example.?/en/``, does not, so a URL is also looked up under each parent
domain that has the same label count as some rule with a path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    translate,
)

from rankdrift.llm.frames import packed, store, unpack_rows

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RANGES_PER_PARTITION = 16


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased. The path continues to ``?``, ``#`` or the end. Both are empty if the URL is null or
    has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's; a null or empty path matches any path. ``rule`` is the host
    and path concatenated, and the longest match wins. Ties go to the host with more labels, then
    to ``block``. Rules without a host or a verdict are ignored. Unmatched URLs get a null ``rule``
    and the ``default`` verdict. All input rows are preserved, including duplicates.
    """
    parsed = packed(
        pages, host=_ascii_lower(_extract_url_part(1)), path=_extract_url_part(2)
    )
    matches = _matches(
        parsed.select("host", "path").distinct(), _build_rule_intervals(rules)
    )
    priority = struct(length("rule").alias("length"), "labels", "verdict", "rule")
    best_matches = store(
        matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    )
    return unpack_rows(
        parsed.join(best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _LOWER)


def _reversed_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _host_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("."))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per rule ``key``, dropping rules whose host or path can never match a URL."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    labels = _reversed_labels(host)
    key = concat_ws("?", _host_key(labels), nullif(path, lit("")))
    is_valid = (
        (host != "") & ~host.rlike("[/?#]") & ~path.rlike("[?#]") & isnotnull("verdict")
    )
    return store(
        rules.filter(is_valid)
        .groupBy(
            key.alias("key"),
            concat(host, path).alias("rule"),
            size(labels).alias("labels"),
            (path != "").alias("has_path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _matches(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find the longest-prefix rule for each lookup key of a distinct ``host`` and ``path``."""
    rule_depths = intervals.filter("has_path").agg(collect_set("labels")).first()[0]
    labels = _reversed_labels(col("host"))
    depth = col("depth")
    lookup_depths = array_union(
        array(size(labels)), lit(rule_depths).cast("array<int>")
    )
    # Appending the full host makes keys unique, so a hot domain can be split at any point.
    key = concat(
        _host_key(F.slice(labels, 1, depth)), lit("?"), "path", lit("#"), "host"
    )
    lookups = store(
        urls.withColumn("depth", explode(lookup_depths))
        .filter(depth <= size(labels))
        .select(key.alias("key"), "host", "path")
    )
    find_range_span = _make_range_lookup(_compute_range_bounds(lookups))
    combined = intervals.drop("has_path").unionByName(lookups, allowMissingColumns=True)
    return (
        combined.withColumn("span", find_range_span(col("key").cast("binary")))
        .select(
            explode(sequence("span.first", "span.last")).alias("range"),
            *combined.columns
        )
        .repartition("range")
        .sortWithinPartitions("range", "key")
        .mapInArrow(
            _sweep_match_rules,
            "host STRING, path STRING, rule STRING, labels INT, verdict STRING",
        )
    )


def _compute_range_bounds(lookups: DataFrame) -> np.ndarray:
    """Sample sorted boundary keys, targeting a fixed number of ranges per shuffle partition."""
    num_partitions = int(lookups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        _RANGES_PER_PARTITION * num_partitions / max(lookups.count(), 1), 1.0
    )
    sample = (
        lookups.sample(fraction, seed=0).select(col("key").cast("binary")).toArrow()
    )
    return np.array(sorted(sample["key"].to_pylist()), object)


def _make_range_lookup(bounds: np.ndarray):
    """Build a UDF that maps a key prefix to the first and last range it overlaps."""

    @arrow_udf("first BIGINT, last BIGINT")
    def find_range_span(keys: pa.Array) -> pa.Array:
        starts = keys.to_pylist()
        # 0xFF never occurs in UTF-8, so this sorts after every key with the prefix.
        ends = [key + b"\xff" for key in starts]
        range_ids = [
            np.searchsorted(bounds, np.array(k, object), "right")
            for k in (starts, ends)
        ]
        return pa.StructArray.from_arrays(range_ids, ["first", "last"])

    return find_range_span


def _sweep_match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match lookups to rules in key order, keeping rules that prefix the current key on a stack."""
    stack: list[dict] = []
    for batch in batches:
        matches = []
        for row in batch.to_pylist():
            while stack and not (
                row["range"] == stack[-1]["range"]
                and row["key"].startswith(stack[-1]["key"])
            ):
                stack.pop()
            if row["rule"] is not None:
                stack.append(row)
            elif stack:
                matches.append(stack[-1] | {"host": row["host"], "path": row["path"]})
        schema = batch.select(["host", "path", "rule", "labels", "verdict"]).schema
        yield pa.RecordBatch.from_pylist(matches, schema)
