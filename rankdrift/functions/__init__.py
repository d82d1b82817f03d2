"""Column expressions composed of built-in Spark functions, so they run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column, treating a string as a column name as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown does not duplicate it.

    The result is a Spark generator, so it can only appear at the top level of a ``select``.
    """
    return explode(array(expression))


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and only when the result is needed."""
    return transform(array(value), lambda x: func(x))[0]
