"""Corpus preprocessing for language-model training: cleaning, deduplication, scanning, tokenization and packing.

Document operators expect ``doc_id`` and ``text`` columns. ``queries`` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
