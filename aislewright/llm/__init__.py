"""Prepare a text corpus for training language models: extract, filter, deduplicate, decontaminate, pack and shard.

The package also supports pinning a corpus with a manifest, searching it and formatting conversations.

Documents are rows with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
