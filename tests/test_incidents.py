"""Outages with hand-counted answers, and a day loaded in a format given on the command line."""

from __future__ import annotations

import datetime as dt

from lines import line, lines_frame
from logbeam.operators.classify import classify_lines
from logbeam.operators.incidents import incident_report


def _hour(hour, good, bad, target="/pay", status="503"):
    time = f"15/Jan/2024:{hour:02d}:10:00 +0000"
    return [line(time=time, target=target) for _ in range(good)] + [
        line(time=time, target=target, status=status, ip=f"10.0.1.{i % 3}") for i in range(bad)
    ]


def test_adjacent_failing_hours_form_one_incident(spark):
    values = _hour(9, 5, 10) + _hour(10, 10, 5, status="500") + _hour(11, 9, 3) + _hour(12, 20, 20)
    values += _hour(3, 0, 19) + _hour(9, 30, 2, target="/ok")
    found = incident_report(classify_lines(lines_frame(spark, values))).orderBy("started_at").collect()

    def at(hour):
        return dt.datetime(2024, 1, 15, hour)

    assert [tuple(r) for r in found] == [
        ("/pay", at(9), at(11), 2, 30, 15, 3, 503, 66.67),
        ("/pay", at(12), at(13), 1, 40, 20, 3, 503, 50.0),
    ]
