"""Operators that turn crawled pages into a training corpus.

Task code is pickled by value and shipped with each job, so executors need NumPy, PyArrow, pandas,
xxhash and zstandard installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
