"""Training-data operators: archive records, filters, deduplication, mixing and encoding of text."""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with the job, so executors
# need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
