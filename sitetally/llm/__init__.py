"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame-in, DataFrame-out interface,
and a short ``*_query`` function that applies it to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
