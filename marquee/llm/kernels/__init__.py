"""Kernels that the corpus operators run in Python workers, on one bounded block of rows at a time.

Like :mod:`marquee.kernels`, these modules are pickled by value with each task, so executors don't need them installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
