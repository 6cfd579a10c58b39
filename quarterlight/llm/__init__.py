"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, output."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
