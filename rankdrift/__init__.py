"""Rank-based analytics for decentralized-finance markets, built on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run on executors by value, so this package does not need to be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
