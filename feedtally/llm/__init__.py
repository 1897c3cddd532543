"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns overwrite existing columns with the
same names and preserve the rest. No other column names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
