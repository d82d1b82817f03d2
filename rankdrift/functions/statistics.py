"""Bivariate aggregates. Both values must be non-null in every input row.

Spark's ``corr`` raises on a constant series, and the floating-point variance of such a series may
not be exactly 0, so constant series are detected by comparing the minimum and maximum.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, var_pop, when

from rankdrift.functions import ColumnOrName


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def has_variation(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return whether there is more than one distinct value."""
    return _apply_window(F.min(value), window) < _apply_window(F.max(value), window)


def pearson(
    x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Return the Pearson correlation coefficient, or null if either series is constant."""
    stddev_product = _apply_window(stddev_pop(x), window) * _apply_window(
        stddev_pop(y), window
    )
    coefficient = try_divide(_apply_window(covar_pop(x, y), window), stddev_product)
    return when(has_variation(x, window) & has_variation(y, window), coefficient)


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(has_variation(x), try_divide(covar_pop(x, y), var_pop(x)))
