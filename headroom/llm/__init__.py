"""Text preprocessing for language model training: filtering, deduplication, scoring and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
