"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Rows with a null ``doc_id`` are dropped, and null text is treated as an empty string.
- Rows with the same ``doc_id`` are assumed to be duplicates and get the same result.
- All other columns are ignored, regardless of their names.
- Text is never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
