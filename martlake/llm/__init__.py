"""Operators that prepare text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the ``documents``, ``labels`` and ``embeddings`` tables of a
folder.  Nothing else in the library imports this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry this package's functions with them, so executors need not have it installed.
register_pickle_by_value(sys.modules[__name__])
