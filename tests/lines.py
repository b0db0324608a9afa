"""Builders of small line tables for tests."""

from __future__ import annotations

# Log lines here are made up for the tests; many are malformed on purpose.
BASE = '10.0.0.1 - - [15/Jan/2024:09:05:01 +0000] "GET /a HTTP/1.1" 200 10 0.100'


def line(ip="10.0.0.1", time="15/Jan/2024:09:05:01 +0000", method="GET", target="/a", proto="HTTP/1.1",
         status="200", size="10", seconds="0.100") -> str:
    return f'{ip} - - [{time}] "{method} {target} {proto}" {status} {size} {seconds}'


def lines_frame(spark, values, log_date="2024-01-15", delivery_id=1):
    rows = [(v, log_date, delivery_id) for v in values]
    return spark.createDataFrame(rows, "value string, log_date string, delivery_id bigint")


def dated_lines_frame(spark, pairs, delivery_id=1):
    rows = [(v, d, delivery_id) for v, d in pairs]
    return spark.createDataFrame(rows, "value string, log_date string, delivery_id bigint")
