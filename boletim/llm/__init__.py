"""Text preprocessing for LLM training: filtering, deduplication, mixing and encoding.

The operators take and return DataFrames. `jobs` applies them to the tables in a data folder.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
