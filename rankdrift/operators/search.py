"""Binary search over a sorted array column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_element_at, when


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value_col: str,
    boundaries_col: str,
    max_boundaries: int,
) -> DataFrame:
    """Add ``output_col``, the number of boundaries less than or equal to ``value_col``.

    ``boundaries_col`` must be sorted in ascending order, with at most ``max_boundaries`` elements.

    The search is unrolled instead of using a higher-order function. That keeps it in the
    whole-stage codegen of a preceding broadcast join, where the array is never copied.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = col(output_col) + 2**bit
        should_advance = try_element_at(boundaries_col, probe_index) <= col(value_col)
        df = df.withColumn(
            output_col, when(should_advance, probe_index).otherwise(col(output_col))
        )
    return df
