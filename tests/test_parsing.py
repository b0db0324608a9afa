"""Line classification edge cases: every reason, their priority, fields and windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lines import BASE, line, lines_frame
from logbeam.functions.logformat import FIELDS, LogFormat
from logbeam.operators import classify as C

LOOSE = LogFormat(
    name="loose",
    regex=r'(\S+)\s+-\s+-\s+\[([^\]]+)\]\s+"(\w+)\s+(\S+)\s+HTTP/[\d.]+"\s+(\S+)\s+(\S+)\s+(\S+)',
    groups={f: i + 1 for i, f in enumerate(FIELDS)},
)

# Log lines here are made up for the tests; many are malformed on purpose.
CASES = [
    ("plain", BASE, None),
    ("query string cut at first ?", line(target="/a?x=1?y"), None),
    ("target only a query string", line(target="?x=1", proto="HTTP/2"), None),
    ("surrounding whitespace", "\t " + BASE + " ", None),
    ("ipv6 client", line(ip="::1"), None),
    ("status 100", line(status="100"), None),
    ("status 599", line(status="599"), None),
    ("seconds .5", line(seconds=".5"), None),
    ("seconds 5.", line(seconds="5."), None),
    ("short fields, Z offset, lower-case month", line(time="5/jan/2024:9:5:1 Z"), None),
    ("offset +0530", line(time="15/Jan/2024:09:05:01 +0530"), None),
    ("offset -0500 crossing midnight", line(time="15/Jan/2024:23:30:00 -0500"), None),
    ("empty", "", "empty_line"),
    ("space and tab", " \t", "empty_line"),
    ("garbage", "garbage", "pattern_mismatch"),
    ("user name instead of -", BASE.replace("- -", "- bob"), "pattern_mismatch"),
    ("bytes -", line(size="-"), "pattern_mismatch"),
    ("negative seconds", line(seconds="-0.1"), "pattern_mismatch"),
    ("combined format", BASE.replace(" 10 0.100", ' 10 "-" "curl/8" 0.100'), "pattern_mismatch"),
    ("two-digit status", line(status="20"), "pattern_mismatch"),
    ("status 099", line(status="099"), "invalid_field:status=099"),
    ("status 600", line(status="600"), "invalid_field:status=600"),
    ("seconds 1.2.3", line(seconds="1.2.3"), "invalid_field:response_time_not_float"),
    ("31 February", line(time="31/Feb/2024:09:05:01 +0000"),
     "invalid_field:unparseable_timestamp=31/Feb/2024:09:05:01 +0000"),
    ("no offset", line(time="15/Jan/2024:09:05:01"), "invalid_field:unparseable_timestamp=15/Jan/2024:09:05:01"),
    ("status beats seconds and time", line(status="999", seconds=".", time="bad"), "invalid_field:status=999"),
    ("seconds beat time", line(seconds=".", time="bad"), "invalid_field:response_time_not_float"),
    ("hour 24", line(time="15/Jan/2024:24:00:00 +0000"), "invalid_field:unparseable_timestamp=15/Jan/2024:24:00:00 +0000"),
    ("month spelled Sept", line(time="15/Sept/2024:09:05:01 +0000"),
     "invalid_field:unparseable_timestamp=15/Sept/2024:09:05:01 +0000"),
    ("two spaces before offset", line(time="15/Jan/2024:09:05:01  +0000"),
     "invalid_field:unparseable_timestamp=15/Jan/2024:09:05:01  +0000"),
    ("offset beyond 18 hours", line(time="15/Jan/2024:09:05:01 +1900"),
     "invalid_field:unparseable_timestamp=15/Jan/2024:09:05:01 +1900"),
    ("separator characters inside a field", line(target="/a\u001fb\u001ec"), None),
    ("three-digit day", line(time="001/Jan/2024:09:05:01 +0000"),
     "invalid_field:unparseable_timestamp=001/Jan/2024:09:05:01 +0000"),
    ("lower-case zone letter", line(time="15/Jan/2024:09:05:01 z"),
     "invalid_field:unparseable_timestamp=15/Jan/2024:09:05:01 z"),
    ("offset of 18 hours", line(time="15/Jan/2024:09:05:01 +18:00"), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = lines_frame(spark, [v for _, v, _ in CASES] + ["x" * 600])
    rows = C.classify_lines(df).collect()
    return {r["value"]: r for r in rows}


@pytest.mark.parametrize("name,value,reason", CASES, ids=[c[0] for c in CASES])
def test_reason(classified, name, value, reason):
    assert classified[value]["reason"] == reason


def test_exactly_one_outcome_per_line(spark):
    df = lines_frame(spark, [v for _, v, _ in CASES] * 3)
    out = C.classify_lines(df)
    assert out.count() == df.count()
    valid = out.filter("reason IS NULL").count()
    rejected = out.filter("reason IS NOT NULL").count()
    assert valid + rejected == df.count()


def _events(spark, values, log_date="2024-01-15"):
    ev = C.parsed_events(C.classify_lines(lines_frame(spark, values, log_date)))
    return {r["ip"] + r["endpoint"] + str(r["status_code"]) + str(r["response_time_ms"]): r for r in ev.collect()}, ev


def test_event_fields(spark):
    _, ev = _events(spark, [BASE])
    r = ev.collect()[0]
    assert r["endpoint"] == "/a"
    assert r["status_category"] == "2xx"
    assert r["response_time_ms"] == 100.0
    assert r["window_start"] == dt.datetime(2024, 1, 15, 9, 0)
    assert r["bytes_sent"] == 10
    assert r["log_date"] == "2024-01-15"


@pytest.mark.parametrize(
    "value,field,expected",
    [
        (line(target="/a?x=1?y"), "endpoint", "/a"),
        (line(target="?x=1", proto="HTTP/2"), "endpoint", ""),
        (line(status="100"), "status_category", "1xx"),
        (line(status="599"), "status_category", "5xx"),
        (line(seconds=".5"), "response_time_ms", 500.0),
        (line(seconds="5."), "response_time_ms", 5000.0),
        (line(seconds="0.123456"), "response_time_ms", 123.46),
        (line(seconds="0.000125"), "response_time_ms", 0.12),
        (line(seconds="0.000135"), "response_time_ms", 0.14),
        (line(time="5/jan/2024:9:5:1 Z"), "timestamp", dt.datetime(2024, 1, 5, 9, 5, 1)),
        (line(time="15/Jan/2024:09:05:01 +0530"), "timestamp", dt.datetime(2024, 1, 15, 3, 35, 1)),
        (line(time="15/Jan/2024:09:05:01 +0530"), "window_start", dt.datetime(2024, 1, 15, 3, 30)),
        (line(time="15/Jan/2024:09:05:01 +05:30"), "window_start", dt.datetime(2024, 1, 15, 3, 30)),
        (line(time="15/Jan/2024:23:30:00 -0500"), "window_start", dt.datetime(2024, 1, 16, 4, 0)),
        (line(time="15/Jan/2024:23:30:00 -0500"), "log_date", "2024-01-15"),
        (line(time="01/Jan/1970:00:00:07 +0000"), "window_start", dt.datetime(1970, 1, 1, 0, 0)),
    ],
)
def test_event_values(spark, value, field, expected):
    r = C.parsed_events(C.classify_lines(lines_frame(spark, [value]))).collect()[0]
    got = r[field]
    if isinstance(got, dt.datetime) and got.tzinfo is not None:
        got = got.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert got == expected


def test_raw_line_keeps_whitespace_and_is_cut_at_500(spark):
    out = C.rejected_lines(C.classify_lines(lines_frame(spark, [" \t", "x" * 600]))).collect()
    by_reason = {r["rejection_reason"]: r["raw_line"] for r in out}
    assert by_reason["empty_line"] == " \t"
    assert by_reason["pattern_mismatch"] == "x" * 500


@pytest.mark.parametrize(
    "value,reason,bytes_sent",
    [
        (line(status="OK"), "invalid_field:status_not_integer=OK", None),
        (line(seconds="-0.1"), "invalid_field:negative_response_time", None),
        (line(size="-"), "invalid_field:bytes_not_integer=-", None),
        (line(size="-5"), None, -5),
    ],
)
def test_loose_format_reasons(spark, value, reason, bytes_sent):
    r = C.classify_lines(lines_frame(spark, [value]), LOOSE).collect()[0]
    assert r["reason"] == reason
    assert r["bytes_sent"] == bytes_sent


def test_invalid_utf8_is_its_own_reason(spark):
    # Made-up line for the test: one byte 0xFF, which is not valid UTF-8.
    df = spark.range(1).select(
        F.concat(F.lit("10.0.0.1 "), F.unhex(F.lit("FF")).cast("string")).alias("value"),
        F.lit("2024-01-15").alias("log_date"),
    )
    assert C.classify_lines(df).collect()[0]["reason"] == "invalid_encoding"


def test_null_line_is_empty(spark):
    df = spark.createDataFrame([(None, "2024-01-15")], "value string, log_date string")
    assert C.classify_lines(df).collect()[0]["reason"] == "empty_line"


def test_extracted_fields_are_unchanged_text(spark):
    value = line(target="/A/b?Q=1", status="999")
    r = C.extracted_fields(C.classify_lines(lines_frame(spark, [value]))).collect()[0]
    assert (r["ip"], r["time_text"], r["method"], r["target"], r["status_text"], r["bytes_text"], r["seconds_text"]) == (
        "10.0.0.1", "15/Jan/2024:09:05:01 +0000", "GET", "/A/b?Q=1", "999", "10", "0.100"
    )


def test_multi_format_picks_first_fitting(spark):
    combined = BASE.replace(" 10 0.100", ' 10 "-" "curl/8" 0.100')
    df = lines_frame(spark, [BASE, combined, "junk", ""])
    rows = {r["value"]: r for r in C.multi_format_outcomes(df).collect()}
    assert rows[BASE]["format"] == "common_time" and rows[BASE]["reason"] is None
    assert rows[combined]["format"] == "combined_time" and rows[combined]["reason"] is None
    assert rows["junk"]["format"] is None and rows["junk"]["reason"] == "pattern_mismatch"
    assert rows[""]["format"] is None and rows[""]["reason"] == "empty_line"


def test_classification_plan_has_no_python_and_one_regex_pass(spark):
    df = lines_frame(spark, [BASE])
    plan = C.parsed_events(C.classify_lines(df))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate" in plan
