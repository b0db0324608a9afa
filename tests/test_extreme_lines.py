"""Lines and baselines at the edge of what the types hold, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from lines import line, lines_frame

from logbeam.operators import classify as C
from logbeam.operators import endpoints, metrics
from logbeam.plans.maintenance import rolled_up_metrics


@pytest.mark.parametrize("digits", [14, 19, 40])
def test_endless_response_times_are_valid(spark, digits):
    lines = lines_frame(spark, [line(seconds="9" * digits), line(seconds="0.250")])
    classified = C.classify_lines(lines)
    assert classified.where("reason is not null").count() == 0
    assert sorted(r["response_time_ms"] for r in C.parsed_events(classified).collect()) == [250.0, 9e14]
    row = metrics.hourly_metrics(classified).collect()[0]
    assert row["request_count"] == 2 and row["avg_response_ms"] == pytest.approx(450_000_000_000_125.0, rel=1e-15)


def test_long_response_times_are_exact(spark):
    classified = C.classify_lines(lines_frame(spark, [line(seconds=s) for s in ("20000000", "20000000", "20000001.5")]))
    assert sorted(r["response_time_ms"] for r in C.parsed_events(classified).collect()) == [2e10, 2e10, 20_000_001_500.0]
    row = metrics.hourly_metrics(classified).collect()[0]
    assert row["avg_response_ms"] == 20_000_000_500.0 and row["p95_response_ms"] == 20_000_001_350.0


def test_response_times_that_are_no_numbers_are_rejected(spark):
    lines = lines_frame(spark, [line(seconds=s) for s in (".", "..", "1.2.3", "9" * 40 + ".1.")])
    assert C.classify_lines(lines).where("reason is null").count() == 0


def test_byte_totals_beyond_bigint_are_null(spark):
    huge = str(9 * 10**18)
    for seconds in (("0.1", "0.1"), ("0.1", "0.2")):
        classified = C.classify_lines(lines_frame(spark, [line(size=huge, seconds=s) for s in seconds]))
        assert metrics.hourly_metrics(classified).collect()[0]["total_bytes"] is None


def test_rolled_up_error_rate_covers_all_classes(spark):
    hour = dt.datetime(2020, 1, 1, 5)
    rows = [(hour, "/a", c, 100, 50.0, 10.0, 20.0, 1, "2020-01-01", None) for c in ("2xx", "5xx")]
    schema = "window_start timestamp_ntz, endpoint string, status_category string, request_count long, error_rate double, avg_response_ms double, p95_response_ms double, total_bytes long, log_date string, loaded_at timestamp_ntz"
    table = spark.createDataFrame(rows, schema).selectExpr("* except (error_rate, avg_response_ms, p95_response_ms)", "cast(error_rate as decimal(5,2)) error_rate", "cast(avg_response_ms as decimal(18,2)) avg_response_ms", "cast(p95_response_ms as decimal(18,2)) p95_response_ms")
    assert {float(r["error_rate"]) for r in rolled_up_metrics(table, "2025-10-15").collect()} == {50.0}


def test_latency_regression_needs_the_day_before(spark):
    days = {"01": "0.100", "02": "0.300", "04": "0.200"}
    classified = C.classify_lines(lines_frame(spark, [line(time=f"{d}/Sep/2025:10:00:00 +0000", seconds=s) for d, s in days.items()]))
    found = endpoints.latency_regression(classified).collect()
    assert [(r["window_date"].day, r["previous_p95_ms"], r["p95_response_ms"]) for r in found] == [(2, 100.0, 300.0)]
