"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
