"""Kernels that run in Python workers: NumPy operations on size-bounded blocks, and ZIP extraction.

Spark partitions and shuffles the blocks. These modules import nothing from the rest of the library and are
pickled by value with each task, so executors need NumPy and PyArrow but do not need Marquee installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
