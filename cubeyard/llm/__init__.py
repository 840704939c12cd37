"""Operators that prepare a text corpus for training language models.

Input tables have an integer ``doc_id`` column and a ``text`` column. See ``README.md`` in this
directory for the list of operators. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
