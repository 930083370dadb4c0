"""refinery: turn messy raw data into checked, queryable tables with Spark.

Functions of this package that run inside tasks (``mapInPandas`` bodies) are
pickled by value, so executors need only PySpark, pandas and NumPy, not an
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
