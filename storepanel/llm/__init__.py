"""Operators that turn raw pages and documents into training data for language models.

Each operator takes DataFrames and reads only the columns it needs, so extra columns never affect
it, regardless of their names. :mod:`storepanel.llm.queries` applies them to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
