"""Similarity search over large collections of time series, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
