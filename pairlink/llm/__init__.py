"""Corpus preparation for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; some also read
``lang`` and ``source``. ``jobs`` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
