"""Trends and daily rankings of count reports, built on Spark DataFrames.

``sources`` reads the inputs, ``operators`` and ``models`` transform DataFrames, ``jobs``
and ``streaming`` maintain stored tables, and ``plans`` runs them against a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the numpy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
