"""Spark jobs that load, clean and analyse a rated film catalogue and its visit log."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
