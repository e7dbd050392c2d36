"""Preparing training text at scale: language, duplicates, quality, mixing, packing, scoring."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
