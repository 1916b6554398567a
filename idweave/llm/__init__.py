"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers by value, so workers
# need the libraries it uses but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
