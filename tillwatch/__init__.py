"""Fraud scoring, drift monitoring and audit of money transfers on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers that run on executors are serialized with each task.
# Executors then need NumPy, pandas and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
