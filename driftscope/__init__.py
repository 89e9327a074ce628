"""Detect, explain and monitor semantic drift in timestamped text with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value into the query plan, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
