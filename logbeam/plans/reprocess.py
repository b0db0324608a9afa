"""Reloading log dates after their line format was corrected.

When servers start to write another format, their lines pile up among the dead
letters and are missing from the metrics. Reprocessing judges every line by the
old format and by the corrected one, loads the corrected outcome, and takes the
lines that now fit out of the stored dead letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.logformat import COMMON_FORMAT, LogFormat
from logbeam.functions.text import truncate_raw_line
from logbeam.operators import classify as C
from logbeam.operators import clients as CL
from logbeam.operators import metrics as M
from logbeam.operators.sketches import hourly_latency_sketches
from logbeam.plans import daily
from logbeam.session import fresh_work_dir
from logbeam.sinks.store import LogStore, load_key

SUMMARY_SCHEMA = (
    "log_date string, lines bigint, rejected_before bigint, rejected_after bigint, metric_rows_added bigint, "
    "metric_rows_changed bigint, dead_letters_recovered bigint"
)
_OUTCOME = ("log_date", "before", "after", "reason", "ip", "method", "target", "ts", "offset_sec", "status_code", "bytes_sent", "latency_c")


def both_outcomes(lines: DataFrame, old: LogFormat, new: LogFormat) -> DataFrame:
    """Every line's outcome ``before`` and ``after`` the correction: one row if they are the same, else two.

    Rows of valid outcomes go without the line's text.
    """
    outcomes = C.classify_before_and_after(lines.select("value", "log_date"), old, new)
    text = F.when(F.col("reason").isNotNull(), truncate_raw_line(F.col("value")))
    return outcomes.select(text.alias("value"), *_OUTCOME)


def changed_metric_rows(both: DataFrame) -> DataFrame:
    """Per log date, metric rows that exist only afterwards, and those with another measure than before."""
    was, now = F.col("before"), F.col("after")
    return both.where("after is not null").groupBy("log_date").agg(
        F.count_if(was.isNull()).alias("metric_rows_added"),
        F.count_if(was.isNotNull() & ~was.eqNullSafe(now)).alias("metric_rows_changed"),
    )


def recovered_dead_letters(outcomes: DataFrame) -> DataFrame:
    """``raw_line`` and ``log_date`` of dead letters that no line gives any more."""
    texts = outcomes.where("value is not null and reason is not null").groupBy(F.col("value").alias("raw_line"), "log_date").agg(
        F.count_if(F.col("before")).alias("before"), F.count_if(F.col("after")).alias("after")
    )
    return texts.where("before > 0 and after = 0").select("raw_line", "log_date")


def reprocess(spark: SparkSession, lines: DataFrame, store: LogStore, new: LogFormat, old: LogFormat = COMMON_FORMAT) -> DataFrame:
    """Reloads all dates of ``lines`` into ``store`` with the format ``new``; one row per date.

    Metrics are upserted, top lists replaced, and dead letters that only the
    new format rejects are added. Running it again changes only load times.
    """
    stamp = F.lit(daily.now_utc()).cast("timestamp_ntz")
    work = fresh_work_dir(spark, "logbeam-reprocess")
    outcomes = both_outcomes(lines, old, new)
    outcomes.write.parquet(f"{work}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{work}/outcomes")
    after = outcomes.where("after")

    M.metrics_before_and_after(outcomes).write.parquet(f"{work}/metrics")
    both = spark.read.parquet(f"{work}/metrics")
    metrics = both.where("after is not null").select(*M.METRIC_KEYS, "after.*")
    recovered_dead_letters(outcomes).write.parquet(f"{work}/recovered")
    recovered = spark.read.parquet(f"{work}/recovered")

    counts = outcomes.groupBy("log_date").agg(
        F.count_if(F.col("before")).alias("lines"),
        F.count_if(F.col("before") & F.col("reason").isNotNull()).alias("rejected_before"),
        F.count_if(F.col("after") & F.col("reason").isNotNull()).alias("rejected_after"),
    )
    freed = recovered.groupBy("log_date").agg(F.count("*").alias("dead_letters_recovered"))
    summary = counts.join(changed_metric_rows(both), "log_date", "left").join(freed, "log_date", "left")
    # One row per date, taken before the store changes.
    rows = summary.na.fill(0).select("log_date", *[part.split()[0] for part in SUMMARY_SCHEMA.split(", ")[1:]]).collect()

    dates = sorted(r["log_date"] for r in rows)
    store.upsert_metrics(metrics, stamp, load_key("reprocessed", *dates))
    store.replace_top_ips(CL.top_ips(after, 10), stamp)
    store.replace_latency_sketches(hourly_latency_sketches(after, "log_date"))
    store.remove_dead_letters(recovered)
    store.append_dead_letters(C.rejected_lines(after), stamp, load_key("reprocessed", *dates), dates)
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
