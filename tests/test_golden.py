"""Hand-computed hourly metrics and top addresses for a small day."""

from __future__ import annotations

import datetime as dt

from lines import line, lines_frame
from logbeam.operators import classify as C
from logbeam.operators import metrics as M

# (ip, time, endpoint, status, bytes, seconds), all on 2024-01-15 at +0000.
DAY = [
    ("10.0.0.1", "09:00:00", "/a", "200", "10", "0.100"),
    ("10.0.0.1", "09:10:00", "/a", "200", "20", "0.200"),
    ("10.0.0.1", "09:20:00", "/a", "201", "30", "0.300"),
    ("10.0.0.2", "09:30:00", "/a", "200", "40", "0.400"),
    ("10.0.0.2", "09:40:00", "/a", "400", "5", "0.050"),
    ("10.0.0.3", "09:45:00", "/a", "500", "0", "1.000"),
    ("10.0.0.3", "09:50:00", "/a", "503", "0", "3.000"),
    ("10.0.0.1", "09:59:59", "/b", "200", "7", "0.070"),
    ("10.0.0.4", "10:00:00", "/a", "301", "1", "0.020"),
]


def _classified(spark):
    values = [
        line(ip=ip, time=f"15/Jan/2024:{t} +0000", target=ep, status=st, size=b, seconds=s)
        for ip, t, ep, st, b, s in DAY
    ]
    return C.classify_lines(lines_frame(spark, values))


def test_hourly_metrics(spark):
    rows = M.hourly_metrics(_classified(spark)).collect()
    got = {
        (r["window_start"].hour, r["endpoint"], r["status_category"]): (
            r["request_count"], r["error_rate"], r["avg_response_ms"], r["p95_response_ms"], r["total_bytes"]
        )
        for r in rows
    }
    assert got == {
        (9, "/a", "2xx"): (4, 42.86, 250.0, 385.0, 100),
        (9, "/a", "4xx"): (1, 42.86, 50.0, 50.0, 5),
        (9, "/a", "5xx"): (2, 42.86, 2000.0, 2900.0, 0),
        (9, "/b", "2xx"): (1, 0.0, 70.0, 70.0, 7),
        (10, "/a", "3xx"): (1, 0.0, 20.0, 20.0, 1),
    }
    assert all(r["log_date"] == "2024-01-15" for r in rows)
    assert all(r["window_start"].date() == dt.date(2024, 1, 15) for r in rows)


def test_latency_percentiles_are_ordered(spark):
    for r in M.latency_percentiles(_classified(spark)).collect():
        assert r["p50_response_ms"] <= r["p95_response_ms"] <= r["p99_response_ms"]
