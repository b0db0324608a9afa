"""Bounded-memory estimates checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logbeam import jobs
from logbeam.operators import classify as C


@pytest.fixture(scope="module")
def events(spark, mid_dir):
    ev = C.valid_events(C.classify_lines(jobs._all_lines(spark, mid_dir)))
    return ev.select("log_date", "window_start", "endpoint", "status_category", "ip", "latency_c").cache()


def _rank_ok(values, est, q=0.95, tol=0.01):
    n = len(values)
    below = sum(1 for v in values if v <= est)
    above = sum(1 for v in values if v >= est)
    return est in values and below >= math.ceil((q - tol) * n) and above >= math.ceil((1 - q - tol) * n)


def test_hourly_p95_estimate(spark, mid_dir, events):
    keys = ["log_date", "window_start", "endpoint", "status_category"]
    exact = {tuple(r[k] for k in keys): r for r in jobs.hourly_metrics(spark, mid_dir).collect()}
    values = {
        tuple(r[k] for k in keys): [v / 100.0 for v in r["v"]]
        for r in events.groupBy(*keys).agg(F.collect_list("latency_c").alias("v")).collect()
    }
    approx = jobs.approx_hourly_p95(spark, mid_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        k = tuple(r[c] for c in keys)
        if r["request_count"] < 100:
            assert round(r["p95_approx_ms"], 2) == exact[k]["p95_response_ms"] or abs(
                r["p95_approx_ms"] - exact[k]["p95_response_ms"]) <= 0.005 + 1e-9
        else:
            assert _rank_ok(values[k], r["p95_approx_ms"])


def test_daily_p95_from_hourly_sketches(spark, mid_dir, events):
    approx = jobs.sketch_daily_p95_rollup(spark, mid_dir).collect()
    by_day = events.withColumn("window_date", F.to_date("window_start")).groupBy("window_date", "endpoint").agg(
        F.collect_list("latency_c").alias("v")
    )
    values = {(r["window_date"], r["endpoint"]): [v / 100.0 for v in r["v"]] for r in by_day.collect()}
    assert len(approx) == len(values)
    for r in approx:
        vals = values[(r["window_date"], r["endpoint"])]
        assert r["request_count"] == len(vals)
        assert _rank_ok(vals, r["p95_approx_ms"])


def test_distinct_ips_estimate(spark, mid_dir, events):
    exact = {
        (r["log_date"], r["endpoint"]): r["n"]
        for r in events.groupBy("log_date", "endpoint").agg(F.count_distinct("ip").alias("n")).collect()
    }
    for r in jobs.approx_distinct_ips(spark, mid_dir).collect():
        n = exact[(r["log_date"], r["endpoint"])]
        if n <= 100:
            assert r["distinct_ips_approx"] == n
        else:
            assert abs(r["distinct_ips_approx"] - n) <= 0.05 * n


def test_heavy_hitters(spark, mid_dir, events):
    totals = {r["log_date"]: r["n"] for r in events.groupBy("log_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact = {(r["log_date"], r["ip"]): r["n"] for r in events.groupBy("log_date", "ip").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r["log_date"], r["ip"]): r["est_count"] for r in jobs.approx_heavy_hitter_ips(spark, mid_dir).collect()}
    for k, n in exact.items():
        share = n / totals[k[0]]
        if share >= 0.01:
            assert k in got and abs(got[k] - n) <= 0.001 * totals[k[0]]
        if share < 0.009:
            assert k not in got
