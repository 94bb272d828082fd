"""Preparing text corpora for language-model training: web archives, quality rules,
deduplication, secret scans, mixing, sharding and tokenization."""

import sys

from pyspark import cloudpickle

# Python tasks carry this package's code with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
