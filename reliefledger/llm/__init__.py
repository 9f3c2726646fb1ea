"""Text corpus preparation for language model training: filtering, deduplication, redaction, mixing and packing.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Every input row is processed, including duplicates and rows without an id. Empty input produces empty output.
* An output column overwrites an input column of the same name. Extra input columns never affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
