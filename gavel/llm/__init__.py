"""Preparation of language-model training data: cleaning, deduplication, scoring, packing and sharding.

Functions that run inside Spark's Python tasks are sent to executors by
value, so a cluster needs only numpy, pyarrow and the libraries an operator
names, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
