"""Strict JSON parsing, and JSON serialization for sinks that do not support nested types."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from rankdrift.functions import ColumnOrName

# Randomly generated so that an input document cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex


def parse_json(text: ColumnOrName) -> Column:
    """Parse exactly one well-formed JSON value as a VARIANT; return null for anything else.

    Spark's parsers stop after the first value, so they accept a document with an error page
    appended. Wrapping the input in an array, followed by a sentinel, detects trailing content.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_single_value = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return when(is_single_value, try_variant_get(wrapped, "$[0]", "variant"))


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is an array, map or struct."""
    return isinstance(data_type, (ArrayType, MapType, StructType))


def nested_to_json(schema: StructType) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that serializes array, map and struct columns to JSON."""
    return {
        field.name: to_json(field.name) for field in schema if is_nested(field.dataType)
    }


def json_to_nested(schema: StructType) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that reverses :func:`nested_to_json`."""
    return {
        field.name: from_json(field.name, field.dataType)
        for field in schema
        if is_nested(field.dataType)
    }
