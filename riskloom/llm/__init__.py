"""Corpus preprocessing for language-model training. The rest of the library doesn't depend on it.

A document table has an integer ``doc_id`` and a ``text`` column. Operators that score or flag
documents preserve all input rows and columns, overwriting any column that shares a name with an
output column. Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
