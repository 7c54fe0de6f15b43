"""Text classification on Spark, from labelled corpus to model serving."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
