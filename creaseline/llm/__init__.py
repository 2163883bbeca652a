"""Operators that turn a table of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
