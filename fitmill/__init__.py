"""Spark data pipelines for training and evaluating classifiers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
