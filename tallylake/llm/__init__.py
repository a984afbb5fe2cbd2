"""Prepare a text corpus for training language models: filter, deduplicate, count and pack it.

Documents are rows with an integer ``doc_id`` and a ``text``; either may be duplicated or null.
Other columns are ignored, regardless of name, unless an operator documents that it uses them.
Intermediate results are written under ``spark.checkpoint.dir`` and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
