"""Spark jobs for a distributor's product suggestions and sales-area reporting."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
