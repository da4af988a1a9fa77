"""tickwise: market-data analytics on Spark.

Decodes live trade frames landed from a message topic, audits their delivery,
rolls trades and vendor bars into OHLCV series, and fits per-symbol next-day
regressions with full statistical diagnostics.  Every operator is a plain
DataFrame -> DataFrame function, so one job serves any number of symbols.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions from this package that run in Python workers (pandas UDFs, the
# stateful dedupe) are shipped by value, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
