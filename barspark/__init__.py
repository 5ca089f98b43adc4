"""Daily price bars on Spark: ingestion, indicators, forecasts and incremental loads."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so barspark does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
