"""The hour since which an endpoint has stayed slower, from cumulative sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeam.functions.numeric import scaled_to_2dp
from logbeam.operators.classify import valid_events


def latency_shifts(classified: DataFrame, folder: str, factor: float = 1.25, min_requests: int = 20) -> DataFrame:
    """Endpoints whose median latency has been more than ``factor`` times higher since some hour.

    A request is slow if it takes longer than the endpoint's median. The cut is
    the window from which slow requests exceed their share by most; both sides
    need ``min_requests``. Requests counted by window and latency are stored in ``folder``.
    """
    valid_events(classified).groupBy("endpoint", "window_start", "latency_c").agg(F.count("*").alias("n")).write.parquet(folder)
    counted = classified.sparkSession.read.parquet(folder)
    latencies = counted.groupBy("endpoint", "latency_c").agg(F.sum("n").alias("n"))
    medians = latencies.groupBy("endpoint").agg(F.percentile("latency_c", F.lit(0.5), F.col("n")).alias("median"))
    windows = counted.join(medians, "endpoint").groupBy("endpoint", "window_start").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("latency_c") > F.col("median"), F.col("n")).otherwise(0)).alias("slow")
    )
    # An endpoint has one row for each window here.
    every = Window.partitionBy("endpoint")
    earlier = every.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"{c}_{name}": F.sum(c).over(w).cast("decimal(19,0)") for c in ("n", "slow") for name, w in (("before", earlier), ("all", every))}
    shift = F.col("n_before") * F.col("slow_all") - F.col("n_all") * F.col("slow_before")
    cuts = windows.withColumns(sums).where((F.col("n_before") >= min_requests) & (F.col("n_all") - F.col("n_before") >= min_requests))
    best = cuts.groupBy("endpoint").agg(F.min(F.struct((-shift).alias("less"), "window_start")).alias("cut"))
    best = best.select("endpoint", F.col("cut.window_start").alias("slower_since"))

    sided = counted.join(best, "endpoint").groupBy("endpoint", "slower_since", (F.col("window_start") >= F.col("slower_since")).alias("after"), "latency_c")
    sides = sided.agg(F.sum("n").alias("n")).groupBy("endpoint", "slower_since", "after").agg(
        F.sum("n").alias("requests"), F.percentile("latency_c", F.array(F.lit(0.5), F.lit(0.95)), F.col("n")).alias("p")
    )
    pair = sides.groupBy("endpoint", "slower_since").agg(
        *(F.max(F.when(F.col("after") == after, F.struct("requests", "p"))).alias(name) for name, after in (("before", False), ("since", True)))
    )

    def rounded(side: str, place: int) -> Column:
        return scaled_to_2dp(F.rint(F.get(f"{side}.p", F.lit(place)) * 100).cast("long"))

    slower = F.get("since.p", F.lit(0)) > factor * F.get("before.p", F.lit(0))
    return pair.where(slower).select(
        *("endpoint", "slower_since"),
        F.col("before.requests").alias("requests_before"),
        F.col("since.requests").alias("requests_after"),
        rounded("before", 0).alias("p50_before_ms"),
        rounded("since", 0).alias("p50_after_ms"),
        rounded("before", 1).alias("p95_before_ms"),
        rounded("since", 1).alias("p95_after_ms"),
    )
