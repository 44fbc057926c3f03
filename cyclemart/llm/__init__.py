"""Corpus preparation for language model training: filtering, deduplication, scanning, tokenization and sharding.

Every operator reads an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text
is treated as empty, each row is a separate document even if its ID is null or duplicated, empty
input produces empty output, and other columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
