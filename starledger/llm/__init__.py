"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame operator, and ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
