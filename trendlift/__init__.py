"""Fashion trend detection and audience segmentation on Apache Spark.

The package is layered; each layer imports only from those listed above it.

* ``functions``: column expressions.
* ``sources``: table readers and writers.
* ``operators`` and ``models``: DataFrame transformations.
* ``jobs`` and ``streaming``: batch and streaming jobs that write tables.
* ``plans``: predefined queries over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
