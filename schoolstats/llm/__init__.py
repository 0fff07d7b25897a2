"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks get these modules with the function they run, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
