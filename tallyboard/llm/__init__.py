"""Text corpus preparation for LLM training: filtering, deduplication, decontamination, mixing and sharding.

Unless documented otherwise, operators return one row per input row and pass input columns through. An output
column replaces an input column of the same name; internal columns never collide with input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
