"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its executor-side helpers are pickled by
value, so executors need the third-party dependencies but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
