"""Operators that turn crawled documents into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns; ``queries`` runs them on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
