"""Wildfire-risk analytics on Spark: weather cubes, rasters, boundaries, models and risk maps."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with the task. Executors then
# need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
