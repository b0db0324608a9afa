"""Mending the stored metrics of hours whose lines came in files of several dates.

Each load replaces the measures of the hours it sees. Late lines and servers in
other time zones spread one hour over files of two dates, and then the later
load leaves only its own share. The repair counts such hours anew from all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.operators.classify import valid_events
from logbeam.operators.metrics import METRIC_KEYS, by_latency, metrics_from_counts
from logbeam.plans import daily
from logbeam.schemas import HOURLY_METRICS_KEY, HOURLY_METRICS_MEASURES
from logbeam.session import fresh_work_dir
from logbeam.sinks.store import LogStore, to_metric_rows


def split_window_metrics(classified: DataFrame, folder: str) -> DataFrame:
    """Metrics, over all log dates, of every hour and endpoint with events of at least two.

    ``log_date`` is the earliest one. Counted latencies are stored in ``folder``.
    """
    by_latency(valid_events(classified), *METRIC_KEYS).write.parquet(folder)
    counted = classified.sparkSession.read.parquet(folder)
    pair = ["window_start", "endpoint"]
    dates = counted.groupBy(*pair).agg(F.min("log_date").alias("log_date"), F.max("log_date").alias("last_date"))
    split = dates.where("log_date < last_date").drop("last_date")
    whole = metrics_from_counts(counted.join(split, pair, "left_semi"), HOURLY_METRICS_KEY)
    return whole.join(split, pair)


def repair_late_windows(classified: DataFrame, store: LogStore) -> DataFrame:
    """Replaces the measures of split hours in ``store``; one row per metric row written.

    ``stored_count`` is the request count before, null for a row that the store
    lacked. Rows keep their stored log date. A second run changes only load times.
    """
    spark = store.spark
    work = fresh_work_dir(spark, "logbeam-late-windows")
    key = list(HOURLY_METRICS_KEY)
    whole = to_metric_rows(split_window_metrics(classified, f"{work}/counted"), F.lit(None))
    # Histories kept elsewhere may hold a key twice.
    stored = store.metrics().groupBy(*key).agg(F.max("request_count").alias("stored_count"), F.min("log_date").alias("stored_date"))
    repaired = whole.join(stored, key, "left").select(
        *key, "stored_count", *HOURLY_METRICS_MEASURES, F.coalesce("stored_date", "log_date").alias("log_date")
    )
    # Written before the store changes, so that the counts before the repair last.
    repaired.write.parquet(f"{work}/repaired")
    repaired = spark.read.parquet(f"{work}/repaired")
    store.upsert_metrics(repaired.drop("stored_count"), F.lit(daily.now_utc()).cast("timestamp_ntz"), "late-windows")
    return repaired
