"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; `queries` applies them to the
`documents` and `pages` tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
