"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to the tables in a data
directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
