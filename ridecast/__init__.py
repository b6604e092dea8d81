"""Spark jobs for the life cycle of a transit travel-time model, from schedule feeds to rollback."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so the few executor-side functions ship with each job. Executors need numpy and
# pyarrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
