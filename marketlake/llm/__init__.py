"""Operators that turn crawled text into training data for language models.

Every operator takes and returns DataFrames; ``jobs`` applies them to the
exports of a folder.  Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent by value: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
