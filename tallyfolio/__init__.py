"""Valuation, checks and analytics for a multi-currency investment portfolio, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's UDFs by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
