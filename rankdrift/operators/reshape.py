"""Helpers for reshaping DataFrames between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from rankdrift.functions import ColumnOrName, as_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(variants: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Return a generator expression that emits one row per variant, with that variant's columns."""
    structs = [
        struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def deduplicate_column_names(labels: Sequence[str]) -> list[str]:
    """Return unique column names, adding a numeric suffix to empty or colliding labels.

    Labels are compared case-insensitively because Spark ignores case in column names.
    """
    names: dict[str, str] = {}
    for label in labels:
        name, suffix = label, 1
        while not name or name.lower() in names:
            suffix += 1
            name = f"{label} ({suffix})"
        names[name.lower()] = name
    return list(names.values())
