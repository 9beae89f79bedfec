"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder. Functions that run in Python workers are sent by value, so
executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
