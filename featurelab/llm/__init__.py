"""Corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame and the names of its id and text columns, and read no other columns
unless documented. Extra input columns therefore never collide with intermediate column names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
