"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. ``README.md`` in this directory describes the
operators, and ``jobs`` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
