"""Event ingestion, analytics and recommendations for a film service, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
