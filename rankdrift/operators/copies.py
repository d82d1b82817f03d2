"""Deduplication and multiset operations that treat rows with the same key as duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from rankdrift.runtime import checkpoint


def except_all_by_key(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``df`` EXCEPT ALL ``existing_df``, comparing rows by ``key`` only."""
    return lookup_rows_by_key(df.select(*key).exceptAll(existing_df.select(*key)), df)


def lookup_rows_by_key(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return one matching row of ``df`` for each row of ``keys_df``, including duplicate keys."""
    deduped_df = df.join(
        keys_df.distinct(), keys_df.columns, "left_semi"
    ).dropDuplicates(keys_df.columns)
    return keys_df.join(deduped_df, keys_df.columns).select(df.columns)


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key. Intended for wide tables that are cheap to rescan.

    Duplicates are detected from the key columns alone. As long as Spark can broadcast the
    duplicate keys, rows with a unique key are never shuffled or sorted.
    """
    key_hash = xxhash64(*key)
    key_counts = df.groupBy(key_hash.alias("repeated_key")).count()
    duplicate_keys = checkpoint(key_counts.filter(col("count") > 1).drop("count"))
    is_duplicate = key_hash == col("repeated_key")
    deduped_df = df.join(duplicate_keys, is_duplicate, "left_semi").dropDuplicates(
        list(key)
    )
    return df.join(duplicate_keys, is_duplicate, "left_anti").unionByName(deduped_df)
