"""Maintenance jobs: hourly raw partitions and the retention policy.

Retention (raw lines 90 days by partition date, dead letters 30 days by log
date, metrics two years by the UTC date of the window start) is applied by
writing new, retained copies: expired raw partitions are copied to an
archive folder, the kept dead letters and the metrics with expired hourly
rows rolled up to days are written to new folders.  Removing the old
folders is left to the storage's own lifecycle rules, so a job never
deletes data it did not create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.functions.numeric import percent_2dp
from logbeam.operators import classify as C
from logbeam.plans.reports import retention_cutoffs


def with_event_hour(lines: DataFrame) -> DataFrame:
    """Every line with ``hour``: the UTC hour of its window for valid lines, null otherwise."""
    classified = C.event_columns(C.classify_lines(lines))
    return classified.select("value", "log_date", F.hour("window_start").cast("int").alias("hour"))


def write_hourly_partitions(lines: DataFrame, out_path: str) -> None:
    """Writes lines partitioned by ``log_date`` and event ``hour`` (rejected lines: unknown hour).

    The rows are rebalanced on the partition columns: adaptive execution
    gathers each folder's rows into few tasks and splits only oversized ones
    (a busy hour), so folders get a few large files instead of one small
    file from every task.
    """
    df = with_event_hour(lines).hint("rebalance", "log_date", "hour")
    df.write.mode("errorifexists").partitionBy("log_date", "hour").parquet(out_path)


def archive_raw_lines(lines_with_date: DataFrame, archive_path: str, as_of) -> None:
    """Copies raw lines whose partition date is past the raw-line limit to ``archive_path``."""
    limit = retention_cutoffs(as_of)["raw"]
    expired = lines_with_date.filter(F.to_date("log_date") < F.lit(limit))
    expired.write.mode("append").partitionBy("log_date").parquet(archive_path)


def kept_dead_letters(dead_letters: DataFrame, as_of) -> DataFrame:
    limit = retention_cutoffs(as_of)["dead_letters"]
    return dead_letters.filter(~(F.to_date("log_date") < F.lit(limit)))


def rolled_up_metrics(metrics: DataFrame, as_of) -> DataFrame:
    """Metric rows within two years, plus one daily row per expired day, endpoint and class.

    Expired hourly rows of a day become one row at that day's midnight:
    counts and bytes are summed, the mean is weighted by requests, the error
    rate is that of the day and endpoint across status classes, and the P95 is the largest hourly P95 (an upper bound, since
    percentiles do not merge and the raw lines are archived by then).
    """
    limit = retention_cutoffs(as_of)["metrics"]
    expired = F.to_date("window_start") < F.lit(limit)
    keep = metrics.filter(~expired)
    old = metrics.filter(expired)
    day = F.to_date("window_start").cast("timestamp_ntz")
    g = old.groupBy(day.alias("window_start"), "endpoint", "status_category").agg(
        F.sum("request_count").alias("request_count"),
        F.sum(F.col("avg_response_ms") * F.col("request_count")).alias("_lat"),
        F.max("p95_response_ms").alias("p95_response_ms"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min("log_date").alias("log_date"),
        F.max("loaded_at").alias("loaded_at"),
    )
    whole = Window.partitionBy("window_start", "endpoint")
    failed = F.when(F.col("status_category").isin("4xx", "5xx"), F.col("request_count")).otherwise(0)
    error_rate = percent_2dp(F.sum(failed).over(whole), F.sum("request_count").over(whole))
    rolled = g.select(
        "window_start",
        "endpoint",
        "status_category",
        "request_count",
        error_rate.cast("decimal(5,2)").alias("error_rate"),
        (F.col("_lat") / F.col("request_count")).cast("decimal(18,2)").alias("avg_response_ms"),
        F.col("p95_response_ms").cast("decimal(18,2)").alias("p95_response_ms"),
        "total_bytes",
        "log_date",
        "loaded_at",
    )
    return keep.unionByName(rolled)


def apply_retention(lines_with_date: DataFrame, dead_letters: DataFrame, metrics: DataFrame,
                    out_root: str, as_of) -> None:
    """Writes the archive and the retained tables under ``out_root`` (new folders; existing ones fail)."""
    archive_raw_lines(lines_with_date, f"{out_root}/raw_archive", as_of)
    kept_dead_letters(dead_letters, as_of).write.mode("errorifexists").partitionBy("log_date").parquet(
        f"{out_root}/dead_letters"
    )
    (rolled_up_metrics(metrics, as_of).withColumn("window_date", F.to_date("window_start"))
     .write.mode("errorifexists").partitionBy("window_date").parquet(f"{out_root}/metrics"))

