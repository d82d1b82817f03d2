"""Definitions of the measures (ranks and totals) computed for each row over its group.

A *group* is the set of rows that share a value of the *segment* column, such as a category, and
a value of the *scope* column, such as a snapshot time.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last


@dataclass(frozen=True)
class Ranking:
    """An output column ``name`` that ranks ``metric`` within each ``segment`` group."""

    name: str
    segment: str
    metric: str
    largest_first: bool = True

    @property
    def order(self) -> Column:
        """The sort order from best to worst, with nulls last."""
        return (desc_nulls_last if self.largest_first else asc_nulls_last)(self.metric)

    @property
    def score(self) -> Column:
        """The metric, negated if necessary so that lower values rank first."""
        return -col(self.metric) if self.largest_first else col(self.metric)


@dataclass(frozen=True)
class Total:
    """An output column ``name`` that sums ``metric`` within each ``segment`` group."""

    name: str
    segment: str
    metric: str


Measure = Ranking | Total
