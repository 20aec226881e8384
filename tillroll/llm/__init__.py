"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. Output columns overwrite input columns of the same
name; other input columns never collide with an operator's intermediate columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
