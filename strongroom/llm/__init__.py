"""Prepare a text corpus for training language models: filter, deduplicate, clean and pack it.

Unless documented otherwise, operators read only the ``doc_id`` and ``text`` columns, so other
columns may have any name. Every row is a document, even if its ID is null or duplicated, and
null text is treated as empty. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
