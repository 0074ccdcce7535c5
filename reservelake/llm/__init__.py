"""Operators that turn a raw web corpus into training data for language models.

Operators that add columns preserve all input columns, overwriting only those that share a name with
an output column. The package is pickled by value, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
