"""Low-rank factorization of large, sparse rating matrices on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
