"""Operators that prepare text corpora for language model training. Nothing else in the library depends on them.

Each operator selects only the columns it needs, so extra input columns cannot cause name collisions, and returns
an empty result for empty input. Operators that decode text replace invalid UTF-8 with U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
