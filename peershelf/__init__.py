"""Assortment analytics for a store chain: what each store should add, keep and swap out."""

import sys

from pyspark import cloudpickle

from peershelf.config import Rules, Schedule, Selection

__all__ = ["Rules", "Schedule", "Selection"]

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
