"""Single-cell CRISPR screen analysis as Spark DataFrame jobs.

The package's functions are shipped to executors inside the tasks that use
them (pickled by value), so Pandas UDF steps run on a cluster whose Python
workers do not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
