"""Operators that prepare text for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to a folder of tables. Functions of this package travel to Python workers by
value, so executors need the third-party libraries but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
