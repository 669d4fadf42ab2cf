"""PySpark jobs that load, validate and aggregate votes, page views, events and attendance."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize this package's code with each task so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
