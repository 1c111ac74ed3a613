"""LLM training corpus preparation: labeling, filtering, deduplication, mixing and packing.

Operators take any DataFrame and the names of their input columns. Operators named `with_...` return
every input row with added columns, overwriting existing columns of the same name. All others return
only their own output columns and ignore any extra input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
