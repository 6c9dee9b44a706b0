"""Prepare a text corpus for language model training: extraction, filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value, so executors only need numpy, pyarrow and xxhash installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
