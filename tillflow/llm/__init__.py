"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need tillflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
