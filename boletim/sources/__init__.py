"""Readers for directory trees, ZIP archives, CSV snapshots and Parquet tables."""

import sys

from pyspark import cloudpickle

# The file I/O in this package is the only Python code that runs on executors. Pickling it by value
# ships it with each job, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
