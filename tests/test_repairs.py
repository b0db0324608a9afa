"""Concurrency, hours spread over several log dates, and erased addresses, against plain loops."""

from __future__ import annotations

import datetime as dt

import pytest
from lines import dated_lines_frame, line, lines_frame
from logbeam.operators import classify as C
from logbeam.operators.concurrency import _changes, peak_concurrency
from logbeam.operators.metrics import hourly_metrics
from logbeam.plans import erasure
from logbeam.plans.late_windows import repair_late_windows
from logbeam.schemas import DEAD_LETTER_TABLE, LOG_DELIVERIES, TOP_IPS_TABLE

HOUR = dt.timedelta(hours=1)


def test_long_requests_count_in_later_hours(spark):
    day = "15/Jan/2024:"
    lines = [
        line(time=f"{day}09:59:00 +0000", seconds="7200"),
        line(time=f"{day}11:30:00 +0000", seconds="0"),
        line(time=f"{day}11:59:00 +0000", seconds="60"),
    ]
    found = peak_concurrency(C.classify_lines(lines_frame(spark, lines)), spark.createDataFrame([], LOG_DELIVERIES)).collect()
    nine, eleven = dt.datetime(2024, 1, 15, 9), dt.datetime(2024, 1, 15, 11)
    # The first request ends at the very instant at which the last one starts.
    assert sorted(tuple(r)[1:] for r in found) == [(nine, 1, 1, nine.replace(minute=59)), (eleven, 2, 1, eleven)]
    assert {r.server for r in found} == {None}


def test_a_busy_server_has_one_change_a_second(spark):
    lines = [line(seconds=f"0.{i:03}") for i in range(1, 60)]
    changes = _changes(C.classify_lines(lines_frame(spark, lines)), spark.createDataFrame([], LOG_DELIVERIES))
    assert sorted((r.change, r.started) for r in changes.collect()) == [(-59, 0), (0, 0), (59, 59)]


# Addresses and texts are made up for the test.
@pytest.mark.parametrize("text, expected", [
    ("10.0.1.2 - 10.0.1.2:80", "- - -:80"),
    ("10.0.1.23 110.0.1.2 10.0.1.2.3 9.10.0.1.2", None),
    ("10.0.1.2. x10.0.1.2", "-. x-"),
    ("10x0.1.2", None),
    ("FD00::A1 [fd00::a1]", "- [-]"),
    ("fd00::a1f fd00::a1:7 1:fd00::a1", None),
    ("fd00::a1.7 fd00::a1g", "-.7 -g"),
    ("", None),
])
def test_addresses_are_found_whole(spark, tmp_path, text, expected):
    lines = dated_lines_frame(spark, [(text, "2024-01-15"), (None, "2024-01-15")])
    erased = erasure.erase_from_lines(lines, ["10.0.1.2", "fd00::a1"], str(tmp_path / "lines"))
    assert {r.value for r in erased.read().collect()} == {text if expected is None else expected, None}
    assert [tuple(r) for r in erased.changes.collect()] == ([("2024-01-15", 1, 0)] if expected else [])


def test_erased_tables_have_nothing_left_to_erase(spark, tmp_path):
    dead = spark.createDataFrame([
        ("10.0.1.2 bad", "pattern_mismatch", "2024-01-15", None), ("- bad", "empty_line", "2024-01-15", None),
        ("10.0.1.2 bad", "pattern_mismatch", "2024-01-16", None), ("x", "invalid_field:ip=10.0.1.2", "2024-01-16", None),
        ("same", "a", "2024-01-17", None), ("same", "a", "2024-01-17", None),
        ("10.0.1.2", "undated", None, None),
    ], DEAD_LETTER_TABLE)
    top = spark.createDataFrame([("10.0.1.2", 5, 1, None, "2024-01-15", None), ("10.0.1.3", 4, 1, None, "2024-01-16", None)], TOP_IPS_TABLE)
    cases = [
        (erasure.erase_from_dead_letters, dead, [("2024-01-15", 1, 1), ("2024-01-16", 2, 0), (None, 1, 0)], 6),
        (erasure.erase_from_top_ips, top, [("2024-01-15", 0, 1)], 1),
    ]
    for n, (erase, table, changes, left) in enumerate(cases):
        erased = erase(table, ["10.0.1.2"], str(tmp_path / f"{n}"))
        assert sorted(map(tuple, erased.changes.collect()), key=str) == sorted(changes, key=str)
        assert erased.read().count() == left
        assert "10.0.1.2" not in str(erased.read().collect())
        again = erase(erased.read(), ["10.0.1.2"], str(tmp_path / f"{n}-again"))
        assert again.changes.count() == 0
        assert again.read().count() == left
    reasons = {r.rejection_reason for r in erasure.erase_from_dead_letters(dead, ["10.0.1.2"], str(tmp_path / "r")).read().collect()}
    assert reasons == {"empty_line", "pattern_mismatch", "invalid_field:ip=-", "a", "undated"}


def test_no_address_is_an_error():
    with pytest.raises(ValueError):
        erasure.address_pattern([])
