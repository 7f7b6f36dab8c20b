"""Keepline: churn and retention analytics for subscriber data, on PySpark.

``functions`` contains column expressions, ``operators`` and ``model`` transform
DataFrames, ``sources`` reads and writes them, ``plans`` and ``streaming`` define the jobs to
schedule, and ``queries`` runs any of these over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialise the NumPy helpers with their tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
