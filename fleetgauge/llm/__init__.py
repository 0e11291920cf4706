"""Operators that turn a table of raw text into training data for language models.

Operators read only ``doc_id``, ``text`` and columns passed as arguments, so extra columns never
cause name collisions. IDs may be null or duplicated, so results include ``text_hash`` alongside
``doc_id``. Use ``documents.select_rows`` to look up the source rows for a result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
