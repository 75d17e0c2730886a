"""Spark jobs over the workspaces, models, reports and lakehouses of an analytics tenant."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
