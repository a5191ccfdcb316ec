"""Game-library analytics on Spark: build tables from raw store, console and catalog responses."""

import sys

from pyspark import cloudpickle

# Pickle task-side Python helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
