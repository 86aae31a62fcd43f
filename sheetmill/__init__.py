"""Generate filled test sheets from class rosters with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
