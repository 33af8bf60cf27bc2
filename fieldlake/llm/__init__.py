"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer `doc_id` column and a `text` column, and follows these conventions
unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Every input row produces an output row, including duplicates. Null ids are preserved.
- Other columns are ignored regardless of name. The `drop_...` functions pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
