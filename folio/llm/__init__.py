"""Preparation of training text: scoring, de-duplication, mixing, sharding,
packing and token counts over a table of documents.

``folio.llm.jobs`` holds the jobs that read the ``documents`` and
``embeddings`` tables of a folder; every other module is one operator or a
helper that takes DataFrames.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
