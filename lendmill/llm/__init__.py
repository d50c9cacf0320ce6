"""Operators that turn a text corpus into training data: filtering, deduplication, mixing and encoding.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that score or flag documents preserve all input
rows and columns and add their own columns, overwriting any with the same name. Task memory scales with the
longest single text, never with the size of the corpus or of any group.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
