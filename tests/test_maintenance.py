"""Hourly raw partitions, retention copies and configuration-declared aggregations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lines import BASE, line, lines_frame
from logbeam import jobs
from logbeam.operators import classify as C
from logbeam.operators import metrics as M
from logbeam.plans import maintenance as MT
from logbeam.plans.reports import retention_counts


def test_hourly_partitions_keep_every_line_and_park_rejects(spark, tmp_path):
    values = [BASE, line(time="15/Jan/2024:23:30:00 -0500"), "junk", ""]
    out = str(tmp_path / "hourly")
    MT.write_hourly_partitions(lines_frame(spark, values), out)
    folders = sorted(os.listdir(os.path.join(out, "log_date=2024-01-15")))
    assert "hour=9" in folders and "hour=4" in folders and "hour=__HIVE_DEFAULT_PARTITION__" in folders
    back = spark.read.schema("value string, log_date string, hour int").parquet(out)
    assert back.count() == 4
    assert back.filter(F.col("hour").isNull()).count() == 2


def test_retention_writes_retained_copies(spark, small_dir, tmp_path):
    from logbeam.sources.raw_logs import lines_for_dates
    from logbeam.sources.tables import LogTables

    t = LogTables(spark, small_dir)
    lines = lines_for_dates(t.access_lines(), "all")
    out = str(tmp_path / "retained")
    as_of = "2025-10-10"
    MT.apply_retention(lines, t.dead_letter_history(), t.metric_history(), out, as_of)
    counts = {r["table_name"]: r for r in retention_counts(t.access_lines(), t.dead_letter_history(),
                                                            t.metric_history(), as_of).collect()}
    kept = spark.read.schema("raw_line string, rejection_reason string, rejected_at timestamp_ntz, log_date string").parquet(
        os.path.join(out, "dead_letters")).count()
    assert kept == counts["dead_letter_history"]["rows_kept"]
    assert counts["access_lines"]["rows_removed"] == 0
    archive = os.path.join(out, "raw_archive")
    assert not os.path.exists(archive) or spark.read.schema("value string, log_date string").parquet(archive).count() == 0


def test_declared_functions(spark):
    values = [line(ip="10.0.0.1", seconds="0.100"), line(ip="10.0.0.2", seconds="0.300", status="500")]
    classified = C.classify_lines(lines_frame(spark, values))
    decl = [("n", "count", "endpoint"), ("ips", "count_distinct", "ip"), ("slowest", "max", "response_time_ms"),
            ("bytes", "sum", "bytes_sent"), ("p50", "percentile_50", "response_time_ms")]
    r = M.declared_aggregations(classified, decl, keys=("log_date", "endpoint")).collect()[0]
    assert (r["n"], r["ips"], r["slowest"], r["bytes"], r["p50"]) == (2, 2, 300.0, 20, 200.0)
