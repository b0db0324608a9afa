"""Loading exactly the log dates that are due.

A date is due if it was never loaded, or if a file for it arrived after its
last load. The store's own record of loads decides, so a run that finds no new
files loads nothing, and a late file is picked up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.timestamps import date_text
from logbeam.plans import daily
from logbeam.sinks.store import LogStore

CATCH_UP_SCHEMA = (
    "log_date string, reason string, new_files bigint, lines_ingested bigint, lines_rejected bigint, "
    "metric_rows bigint, dead_letters_inserted bigint"
)


def due_dates(lines: DataFrame, deliveries: DataFrame, last_loads: DataFrame) -> DataFrame:
    """Dates with lines that are due: ``log_date``, ``reason`` and ``new_files``.

    ``new_files`` counts the files that arrived after the last load, or all of
    a date never loaded; empty files and re-deliveries count too.
    """
    loaded_at = F.to_timestamp("loaded_at")
    files = deliveries.select(date_text(F.col("year"), F.col("month"), F.col("day")).alias("log_date"), "delivered_at")
    files = files.join(last_loads, "log_date", "left").groupBy("log_date").agg(
        F.count_if(F.col("loaded_at").isNull() | (F.col("delivered_at") > loaded_at)).alias("new_files")
    )
    dates = lines.select("log_date").distinct().join(last_loads, "log_date", "left").join(files, "log_date", "left")
    reason = F.when(F.col("loaded_at").isNull(), "never_loaded").when(F.col("new_files") > 0, "new_files")
    return dates.select("log_date", reason.alias("reason"), F.coalesce("new_files", F.lit(0)).alias("new_files")).where("reason is not null")


def catch_up(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, store: LogStore) -> DataFrame:
    """Loads all due dates from ``lines`` into ``store``, in ascending order; one row per date.

    What is due is judged before loading starts. Files that arrive during the
    run count as new for the next one. A date without valid lines stores its
    dead letters and doesn't stop later dates.
    """
    started = daily.now_utc()
    # One row per date.
    due = {r["log_date"]: r for r in due_dates(lines, deliveries, store.last_loads()).collect()}
    if not due:
        return spark.createDataFrame([], CATCH_UP_SCHEMA)
    summary = daily.load_dates(spark, lines, store, sorted(due), run_ts=started, stop_at_failure=False)
    rows = [
        (d, due[d]["reason"], due[d]["new_files"], r["lines_ingested"], r["lines_rejected"], r["metric_rows"], r["dead_letters_inserted"])
        for r in summary.collect()
        for d in [r["log_date"]]
    ]
    return spark.createDataFrame(rows, CATCH_UP_SCHEMA)
