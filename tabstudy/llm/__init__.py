"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them to a folder
of corpus tables. Operators take DataFrames and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
