"""Operators that turn a raw corpus into training data for language models.

Each operator module exposes a generic DataFrame or Column API, and ``jobs`` applies the operators
to the tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
