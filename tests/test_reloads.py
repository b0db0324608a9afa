"""Catching up on due dates and reprocessing after a format change, on a store of the test's own."""

from __future__ import annotations

import datetime as dt

import pytest
from lines import dated_lines_frame, line

from logbeam.functions.logformat import COMMON_FORMAT, EXTENDED_FORMAT
from logbeam.plans.catch_up import catch_up
from logbeam.plans.reprocess import both_outcomes, reprocess
from logbeam.schemas import LOG_DELIVERIES


def deliveries(spark, *files):
    rows = [(i, f"{i}.log", "web", 2024, 1, day, str(i), at) for i, (day, at) in enumerate(files)]
    return spark.createDataFrame(rows, LOG_DELIVERIES)


def test_lines_that_both_formats_read_alike_are_checked_once(spark):
    combined = line(target="/b").replace(" 0.100", ' "-" "agent" 0.100')
    lines = dated_lines_frame(spark, [(text, "2024-01-15") for text in (line(), line(status="999"), "bad", combined)])
    outcomes = both_outcomes(lines, COMMON_FORMAT, EXTENDED_FORMAT)
    assert sorted((r.before, r.after, r.reason, r.target) for r in outcomes.fillna("").collect()) == [
        (False, True, "", "/b"),
        (True, False, "pattern_mismatch", ""),
        (True, True, "", "/a"),
        (True, True, "invalid_field:status=999", "/a"),
        (True, True, "pattern_mismatch", ""),
    ]
