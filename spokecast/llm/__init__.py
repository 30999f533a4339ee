"""Corpus preparation for language model training: filtering, deduplication, scoring and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors. Executor
# code must therefore not depend on the rest of the library, except for ``sources.task_files``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
