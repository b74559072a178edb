"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, each row is
a separate document even if it is a duplicate or has a null ID, null text is treated as empty, text is never
truncated, empty input produces empty output, and output columns replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
