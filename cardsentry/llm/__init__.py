"""Prepare text corpora for language-model training: filter, deduplicate, mix, format and pack.

A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and, for some steps, a ``source``.
Every step treats null text as an empty string and is unaffected by extra columns.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
