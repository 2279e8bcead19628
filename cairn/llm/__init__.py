"""Operators for preparing language-model training data.

Functions that run in tasks are sent to executors whole, so clusters need no installed copy
of this package there, only the libraries it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
