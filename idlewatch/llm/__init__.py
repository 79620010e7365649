"""Operators that turn a web-scale text corpus into training data. No other subpackage uses them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
