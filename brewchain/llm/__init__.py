"""Operators for preparing language-model training text at scale.

Functions of this package travel to the executors with the job, so they needn't be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
