"""Text corpus preprocessing for language model training.

The operators read an integer ``doc_id`` column and a ``text`` column, and share these conventions:

* Null text is treated as empty, and documents are processed in full regardless of length.
* Other columns are ignored or passed through unchanged, regardless of their names.
* Empty input produces an empty result with the usual schema.
* Randomness is derived by hashing a seed and the row, so reruns and task retries are deterministic.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
