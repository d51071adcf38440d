"""Land plot valuation on Spark: clean listings, fit and compare price models, quote requests."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value to ship the NumPy helpers with the tasks that use them,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
