"""Daily demand forecasting for many store and item series, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
