"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a function of DataFrames plus the query that
applies it to a folder of tables. Functions that run in Python workers are
shipped by value, so executors need numpy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
