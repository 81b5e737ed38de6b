"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them to a
folder of tables. No other part of the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their task, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
