"""Detect and explain anomalies in large transaction tables with Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
