"""Forecast hold-out accuracy, behaviour clusters, plan shapes and JDBC statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from logbeam import jobs
from logbeam.operators import classify as C
from logbeam.operators import forecast as FC
from logbeam.operators import metrics as M
from logbeam.sinks import jdbc


def test_forecast_beats_no_forecast_on_held_out_day(spark, mid_dir):
    metrics = jobs.hourly_metrics(spark, mid_dir)
    empty = spark.createDataFrame([], metrics.schema).select("window_start", "endpoint", "status_category", "request_count")
    counts = FC.hourly_requests(empty, metrics).cache()
    held_out = dt.date(2025, 9, 27)
    forecast = FC.forecast_next_day(counts.filter(F.col("day") < held_out), held_out)
    actual = counts.filter(F.col("day") == held_out).select("endpoint", "hour", F.col("requests").alias("actual"))
    joined = forecast.join(actual, ["endpoint", "hour"], "full_outer").fillna(0, ["actual", "forecast_requests"])
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_requests") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("actual"))).alias("zero"),
    ).collect()[0]
    assert err["model"] < err["zero"]


def test_forecast_rows_are_per_endpoint_and_hour(spark, small_dir):
    f = jobs.traffic_forecast(spark, small_dir)
    assert f.count() == f.select("endpoint", "hour").distinct().count()
    assert f.filter((F.col("hour") < 0) | (F.col("hour") > 23) | (F.col("forecast_requests") < 0)).count() == 0


def test_hourly_metrics_plan_has_no_join_and_no_python(spark, small_dir):
    plan = jobs.hourly_metrics(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan
    assert "ObjectHashAggregate" in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    lines = jobs._all_lines(spark, small_dir)
    a = sorted(tuple(r) for r in M.hourly_metrics(C.classify_lines(lines.repartition(1))).collect())
    b = sorted(tuple(r) for r in M.hourly_metrics(C.classify_lines(lines.repartition(7, "value"))).collect())
    assert a == b


def test_jdbc_statements():
    merge = jdbc.upsert_metrics_sql("hourly_metrics", "stage")
    assert merge.startswith("MERGE INTO hourly_metrics t USING stage s ON t.window_start = s.window_start")
    assert "log_date = s.log_date" not in merge.split("WHEN NOT MATCHED")[0]
    insert = jdbc.insert_new_dead_letters_sql("rejected_logs", "stage")
    assert "NOT EXISTS" in insert and "t.raw_line = s.raw_line AND t.log_date = s.log_date" in insert
    delete, add = jdbc.replace_top_ips_sql("top_ips", "stage")
    assert delete.startswith("DELETE FROM top_ips WHERE log_date IN") and add.startswith("INSERT INTO top_ips")


def test_one_regex_pass_per_line_even_under_filters(spark, small_dir):
    events = jobs.parsed_events(spark, small_dir).filter(F.col("status_code") >= 500)
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace(") == 1


def test_top_ips_limits_each_date_before_the_shuffle(spark, small_dir):
    plan = jobs.top_ips(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_rank_matches_a_sorted_list(spark):
    import random

    from logbeam.plans.reports import global_rank

    rnd = random.Random(3)
    rows = [(f"r{i:04d}", rnd.randint(1, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "reason string, n bigint").repartition(7)
    ranked = {r["reason"]: r["rank"] for r in global_rank(df, [F.desc("n"), F.asc("reason")]).collect()}
    expected = {reason: i + 1 for i, (reason, _) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))}
    assert ranked == expected
