"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames and read only the columns they need, by exact name, so other columns never collide.
``queries`` applies each operator to a directory of corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
