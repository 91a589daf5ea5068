"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and tokenization.

Per-document operators return their input with added columns, replacing any existing columns of the same name.
Cross-document operators read ``doc_id`` and ``text``, ignore other columns, and return a separate result table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
