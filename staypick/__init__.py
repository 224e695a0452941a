"""staypick: top-k hotel-cluster recommendation from search and booking logs, on Spark.

The library turns a search/booking history into a ranked list of hotel clusters for each
new search, two ways: exact-key match rules over recency-weighted label tallies, and tree
models over date, destination and label-affinity features. Everything is a DataFrame
operator; pipelines in :mod:`staypick.plans` compose them into jobs over stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
