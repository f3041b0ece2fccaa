"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

All operators tolerate invalid UTF-8. Invalid bytes are decoded as U+FFFD, except in repeated passage detection,
which works on the raw bytes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
