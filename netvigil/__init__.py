"""netvigil: network flow scoring and response analytics on Spark.

Batch and streaming DataFrame jobs that turn captured packets, flow exports,
posted flow records and labelled capture files into a fixed 34-feature
contract, score them with a small neural classifier, authenticate signed event
submissions and fold the firewall action log into a blocklist.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors need
# no installed copy of it (the session may be owned by another application).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
