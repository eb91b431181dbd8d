"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame transformation in its own module. ``queries`` applies them
to the tables in a corpus directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
