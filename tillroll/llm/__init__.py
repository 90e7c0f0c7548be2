"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package.  Task code is shipped to
the executors by value, so they need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
