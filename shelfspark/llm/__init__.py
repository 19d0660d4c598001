"""Text corpus preprocessing for language model training. The rest of the library doesn't depend on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
