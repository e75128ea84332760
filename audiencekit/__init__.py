"""audiencekit: turn an online store's catalog and order history into mailing-list audiences.

The package is a set of DataFrame-in, DataFrame-out functions over the store's tables
(``sources``), the expressions they share (``functions``), the batch operators
(``operators``), outbound messages and their delivery (``sinks``), end-to-end jobs over a
store folder (``plans``) and Structured Streaming jobs over the event feeds
(``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers on a cluster need not have this package installed: functions that run
# inside tasks (pandas UDFs, mapInPandas bodies) are shipped by value with the task.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
