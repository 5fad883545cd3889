"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and scoring.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, rows with a null id are dropped, rows with the
same id are assumed to have the same text, other columns are ignored regardless of their names, and
empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
