"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing, sharding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors need only numpy, pyarrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
