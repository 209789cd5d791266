"""Row-level helper functions. Most take and return Spark SQL expression strings."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers don't need this package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
