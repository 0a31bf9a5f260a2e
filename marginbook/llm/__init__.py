"""LLM training data preparation: filtering, deduplication, tokenization, archiving and search.

The rest of the library doesn't depend on this subpackage. Each module implements one operator with
a generic interface, and `queries` applies the operators to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
