"""keyfold: keyed event analytics on Spark.

The same DataFrame functions run over stored tables (batch replay) and over
Structured Streaming inputs.  Sub-packages:

* ``sources``   -- reading tables and raw log records, JSON decoding, incremental ingest
* ``functions`` -- column expressions (card masking, money math, time handling)
* ``operators`` -- keyed building blocks: latest-by-key tables, sessions, windows,
  as-of / interval / lookup joins, hot-key-safe ordered frames, top-k, co-grouping
* ``plans``     -- the retail and market jobs composed from the operators
* ``streaming`` -- streaming sinks and stateful processors for the same jobs
"""

__version__ = "0.1.0"

from pyspark import cloudpickle as _cloudpickle

# User functions and stateful processors defined in this package are shipped
# to the Python workers by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(__import__(__name__))
