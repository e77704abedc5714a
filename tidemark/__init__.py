"""tidemark: Spark-native analytics over logs, tables, graphs and event streams.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from the
DataFrame and SQL APIs, so Catalyst plans it and Tungsten runs it.  Named jobs
that read a folder of Parquet tables live in :mod:`tidemark.plans`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run in Python workers (user-function
# operators, keyed state) are shipped by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
