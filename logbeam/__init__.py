"""logbeam: web-server access-log analytics on Spark.

The library turns date-partitioned raw access-log text into typed request
events, keeps malformed lines as dead letters with the reason each failed,
computes hourly traffic, error-rate and latency metrics plus daily top client
addresses, and loads the results so that reruns and backfills never duplicate
rows.  Every transformation is a lazy ``DataFrame -> DataFrame`` function built
from Spark's native expressions; I/O happens only at the edges
(``logbeam.sources`` and ``logbeam.sinks``).
"""

from logbeam.functions.logformat import COMBINED_FORMAT, COMMON_FORMAT, LogFormat

__all__ = ["COMMON_FORMAT", "COMBINED_FORMAT", "LogFormat"]
