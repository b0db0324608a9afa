"""Clients that got through after failing again and again.

Requests are first counted by client and second, so that a client has at most
as many rows as there are seconds, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.operators.classify import valid_events
from logbeam.operators.metrics import is_error


def attack_sequences(classified: DataFrame, folder: str, min_failures: int = 3) -> DataFrame:
    """One row per unbroken run of at least ``min_failures`` failed requests that a success ends.

    All endpoints of a client count together, whatever time lies between. At the
    same time, failures come before successes. Counted requests are stored in ``folder``.
    """
    counted = valid_events(classified).groupBy("ip", "ts", "endpoint").agg(
        F.count_if(is_error()).alias("failures"), F.count_if(~is_error()).alias("successes")
    )
    counted.write.parquet(folder)
    counted = classified.sparkSession.read.parquet(folder)
    moments = counted.groupBy("ip", "ts").agg(
        F.sum("failures").alias("failures"), F.min(F.when(F.col("successes") > 0, F.col("endpoint"))).alias("success_endpoint")
    )
    # A run ends at the first success at or after each of its failures. Going back in time, that is the last one
    # met so far, which takes one step for each row instead of a search through all that follow.
    ahead = Window.partitionBy("ip").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    success = F.when(F.col("success_endpoint").isNotNull(), F.struct("ts", "success_endpoint"))
    ended = moments.withColumn("success", F.last(success, ignorenulls=True).over(ahead)).where("success is not null and failures > 0")
    by_endpoint = counted.where("failures > 0").select("ip", "ts", "endpoint", "failures").join(ended.select("ip", "ts", "success"), ["ip", "ts"])
    by_endpoint = by_endpoint.groupBy("ip", "success", "endpoint").agg(F.sum("failures").alias("failures"), F.min("ts").alias("since"))
    runs = by_endpoint.groupBy("ip", "success").agg(
        F.min("since").alias("failing_since"), F.sum("failures").alias("failed_requests"), F.count("*").alias("failed_endpoints")
    )
    return runs.where(F.col("failed_requests") >= min_failures).select(
        "ip", "failing_since", F.col("success.ts").alias("succeeded_at"), "failed_requests", "failed_endpoints", "success.success_endpoint"
    )
