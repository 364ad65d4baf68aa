"""Spark jobs that generate brand recommendations from card transactions."""

import sys

from pyspark import cloudpickle

# Serialize the numpy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
