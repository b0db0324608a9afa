"""Visits of clients: runs of requests without a long pause.

Two requests in one slice of time as wide as the longest pause always belong
to one visit. So requests are first counted by client, slice and endpoint, which
spreads a busy client over many tasks; visits are then joined from slices, of
which even the busiest client has few.

Most clients send few requests in a slice or visit, so rows are dealt out by
these before they are counted: partial counts would be wider than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.operators.classify import valid_events
from logbeam.operators.metrics import is_error


def _request_slices(classified: DataFrame, gap_minutes: int) -> DataFrame:
    """Requests by client, slice of time and endpoint: number, errors, bytes, first and last time."""
    # Log times are whole seconds.
    at = F.unix_seconds("ts")
    part = F.floor(at / F.lit(gap_minutes * 60)).alias("slice")
    requests = valid_events(classified).select("ip", part, "endpoint", at.alias("at"), is_error().alias("error"), "bytes_sent")
    return requests.repartition("ip", "slice").groupBy("ip", "slice", "endpoint").agg(
        F.count("*").alias("n"),
        F.count_if("error").alias("errors"),
        F.sum(F.col("bytes_sent").cast("decimal(38,0)")).alias("bytes"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
    )


def client_sessions(classified: DataFrame, folder: str, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a client's requests with at most ``gap_minutes`` between neighbours.

    Visits run on across midnight and across files. Where several requests share
    the first or last time, the entry or exit endpoint is the smallest of them.
    Total bytes beyond ``bigint`` are null. Counted requests are stored in ``folder``.
    """
    _request_slices(classified, gap_minutes).write.parquet(folder)
    requests = classified.sparkSession.read.parquet(folder)
    by_time = Window.partitionBy("ip").orderBy("slice")
    slices = requests.groupBy("ip", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.col("first") - F.lag("last").over(by_time)
    opens = F.when(pause.isNull() | (pause > gap_minutes * 60), F.col("first"))
    visits = slices.withColumn("opens", opens).select("ip", "slice", F.last("opens", ignorenulls=True).over(by_time).alias("visit"))
    by_endpoint = requests.join(visits, ["ip", "slice"]).groupBy("ip", "visit", "endpoint").agg(
        *(F.sum(c).alias(c) for c in ("n", "errors", "bytes")), F.min("first").alias("first"), F.max("last").alias("last")
    )
    sessions = by_endpoint.repartition("ip", "visit").groupBy("ip", "visit").agg(
        F.max("last").alias("last"),
        F.sum("n").alias("request_count"),
        F.count("*").alias("unique_endpoints"),
        F.sum("errors").alias("error_count"),
        F.sum("bytes").try_cast("bigint").alias("total_bytes"),
        F.min(F.struct("first", "endpoint")).alias("entry"),
        F.min(F.struct(-F.col("last"), "endpoint")).alias("exit"),
    )
    return sessions.select(
        "ip",
        F.timestamp_seconds("visit").alias("started_at"),
        F.timestamp_seconds("last").alias("ended_at"),
        *("request_count", "unique_endpoints", "error_count", "total_bytes"),
        F.col("entry.endpoint").alias("entry_endpoint"),
        F.col("exit.endpoint").alias("exit_endpoint"),
    )
