"""Line classification: every raw line gets exactly one outcome.

A line is valid, or rejected with the first failing check in this fixed
priority order:

1. ``empty_line`` - nothing left after stripping white space at both ends
   (``invalid_encoding`` comes first for raw text that is not valid UTF-8);
2. ``pattern_mismatch`` - the stripped line does not fit the format;
3. ``invalid_field:status_not_integer=<status>``;
4. ``invalid_field:status=<status>`` - status outside 100..599;
5. ``invalid_field:response_time_not_float``;
6. ``invalid_field:negative_response_time``;
7. ``invalid_field:unparseable_timestamp=<time>``;
8. ``invalid_field:bytes_not_integer=<bytes>``.

Reasons 3, 6 and 8 cannot fire with the shipped format (its groups only admit
digits) but do with looser user formats.

The whole classification is one projection of native expressions.  The line
is matched once: a single ``regexp_replace`` rewrites a fitting line into its
fields joined by a separator, and the cheap ``split`` of that result yields
the fields.  Only lines that contain the separator characters themselves fall
back to per-field ``regexp_extract``.  The result passes through a one-row
``inline`` so later filters on ``reason`` cannot be pushed below it and
re-run the regex.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.functions.logformat import COMBINED_FORMAT, COMMON_FORMAT, FIELDS, LogFormat
from logbeam.functions.text import endpoint_of, status_category, strip_line, truncate_raw_line
from logbeam.functions.timestamps import (
    epoch_to_ntz,
    offset_seconds,
    parse_log_time,
    window_start_epoch,
)

_MARK = "\u001e"  # record separator: prefixes a line the format matched
_SEP = "\u001f"  # unit separator: joins the captured fields

# Output names of the captured texts, in FIELDS order.
FIELD_COLUMNS = ("ip", "time_text", "method", "target", "status_text", "bytes_text", "seconds_text")


def _packed_fields(stripped: Column, fmt: LogFormat) -> Column:
    replacement = _MARK + _SEP.join(f"${fmt.groups[f]}" for f in FIELDS)
    return F.regexp_replace(stripped, F.lit(fmt.anchored), F.lit(replacement))


def _match_columns(df: DataFrame, fmt: LogFormat, prefix: str, skip: Column | None = None) -> DataFrame:
    """Adds ``{prefix}matched`` and the seven captured texts for one format.

    Rows where ``skip`` holds (an earlier format already fits) do not run
    this format's regex at all.  Each step is its own small projection that
    refers to the previous step's columns, which keeps the generated code
    small enough to be compiled.
    """
    stripped = F.col("_stripped")
    packed = F.col(f"{prefix}_packed")
    skip = F.lit(False) if skip is None else skip
    df = df.withColumn(f"{prefix}_packed", F.when(~skip, _packed_fields(stripped, fmt)))
    starts_with_mark = F.startswith(stripped, F.lit(_MARK))
    matched = (
        F.when(skip | (stripped == ""), F.lit(False))
        .when(starts_with_mark, stripped.rlike(fmt.anchored))
        .otherwise(F.startswith(packed, F.lit(_MARK)))
    )
    parts = F.split(F.substr(packed, F.lit(2)), _SEP, -1)
    df = df.withColumns({f"{prefix}matched": matched, f"{prefix}_parts": parts})
    matched = F.col(f"{prefix}matched")
    parts = F.col(f"{prefix}_parts")
    clean_split = (F.size(parts) == len(FIELDS)) & ~starts_with_mark
    df = df.withColumn(f"{prefix}_clean", matched & clean_split)
    clean = F.col(f"{prefix}_clean")
    cols = {}
    for i, (field, out) in enumerate(zip(FIELDS, FIELD_COLUMNS)):
        extracted = F.regexp_extract(stripped, fmt.anchored, fmt.groups[field])
        cols[f"{prefix}{out}"] = F.when(clean, F.get(parts, i)).when(matched, extracted)
    return df.withColumns(cols).drop(f"{prefix}_packed", f"{prefix}_parts", f"{prefix}_clean")


# The longest response time that whole hundredths of a millisecond, taken times 100 for percentiles, hold in
# a bigint: 28,500 years. Longer ones, which no server can have measured, are carried as this value.
LONGEST_SECONDS = 900_000_000_000
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _reason(matched: Column, f: dict, typed: dict, value: Column) -> Column:
    secs = typed["seconds_dec"]
    # Numbers with more digits than the decimal type holds are judged by their text.
    long_number = secs.isNull() & f["seconds_text"].rlike(_NUMBER)
    return (
        F.when(value.isNull(), F.lit("empty_line"))
        .when(~F.is_valid_utf8(value), F.lit("invalid_encoding"))
        .when(F.col("_stripped") == "", F.lit("empty_line"))
        .when(~matched, F.lit("pattern_mismatch"))
        .when(
            typed["status_code"].isNull(),
            F.concat(F.lit("invalid_field:status_not_integer="), f["status_text"]),
        )
        .when(
            ~typed["status_code"].between(100, 599),
            F.concat(F.lit("invalid_field:status="), f["status_text"]),
        )
        .when(secs.isNull() & ~long_number, F.lit("invalid_field:response_time_not_float"))
        .when((secs < 0) | (long_number & F.startswith(f["seconds_text"], F.lit("-"))), F.lit("invalid_field:negative_response_time"))
        .when(
            typed["ts"].isNull(),
            F.concat(F.lit("invalid_field:unparseable_timestamp="), f["time_text"]),
        )
        .when(
            typed["bytes_sent"].isNull(),
            F.concat(F.lit("invalid_field:bytes_not_integer="), f["bytes_text"]),
        )
    )


def _typed(f: dict) -> dict:
    seconds_dec = f["seconds_text"].try_cast("decimal(30,12)")
    ms = F.bround(seconds_dec * 1000, 2)
    return {
        "status_code": f["status_text"].try_cast("int"),
        "seconds_dec": seconds_dec,
        "latency_c": F.when(seconds_dec < LONGEST_SECONDS, (ms * 100).cast("long")).otherwise(LONGEST_SECONDS * 100_000),
        "ts": parse_log_time(f["time_text"]),
        "offset_sec": offset_seconds(f["time_text"]),
        "bytes_sent": f["bytes_text"].try_cast("long"),
    }


def classify_lines(lines: DataFrame, fmt: LogFormat = COMMON_FORMAT, value_col: str = "value") -> DataFrame:
    """Adds the outcome of every line: ``reason`` (null when valid) plus fields.

    Keeps every input column and row.  Added columns: the captured texts
    (``ip``, ``time_text``, ``method``, ``target``, ``status_text``,
    ``bytes_text``, ``seconds_text``; null when the line does not fit the
    format), ``reason``, and for valid lines the typed values ``ts`` (the
    instant), ``offset_sec`` (the line's UTC offset), ``status_code``,
    ``bytes_sent`` and ``latency_c`` (response time in hundredths of a
    millisecond, rounded half to even).
    """
    return classify_lines_multi(lines, [fmt], value_col=value_col, with_format=False)


def classify_lines_multi(
    lines: DataFrame,
    formats: list,
    value_col: str = "value",
    with_format: bool = True,
) -> DataFrame:
    """Classify against several formats; the first format that fits a line is used.

    With ``with_format`` a ``format`` column names the fitting format (null
    for empty and mismatching lines).  Field checks and reasons then apply to
    the fitting format's fields, unchanged.
    """
    if not formats:
        raise ValueError("at least one log format is needed")
    value = F.col(value_col)
    df = lines.withColumn("_stripped", strip_line(value))
    matched = None
    for i, fmt in enumerate(formats):
        df = _match_columns(df, fmt, f"_m{i}", matched)
        hit = F.col(f"_m{i}matched")
        matched = hit if matched is None else (matched | hit)

    def pick(out: str) -> Column:
        expr = None
        for i in range(len(formats)):
            cond = F.col(f"_m{i}matched")
            expr = F.when(cond, F.col(f"_m{i}{out}")) if expr is None else expr.when(cond, F.col(f"_m{i}{out}"))
        return expr

    fields = {out: pick(out) for out in FIELD_COLUMNS}
    df = df.withColumns({f"_f_{out}": c for out, c in fields.items()} | {"_matched": matched})
    if with_format:
        fmt_name = None
        for i, fmt in enumerate(formats):
            cond = F.col(f"_m{i}matched")
            fmt_name = F.when(cond, F.lit(fmt.name)) if fmt_name is None else fmt_name.when(cond, F.lit(fmt.name))
        df = df.withColumn("_format", fmt_name)
    return _judged(df, list(lines.columns), value, with_format)


def classify_before_and_after(lines: DataFrame, old: LogFormat, new: LogFormat) -> DataFrame:
    """Outcomes of every line by a format and by its correction, with the columns of ``classify_lines``.

    Flags ``before`` and ``after`` say by which format: one row has both where
    the two read the line alike, and else each format has its own row. Fields
    are so checked once for most lines.
    """
    df = lines.withColumn("_stripped", strip_line(F.col("value")))
    readings = []
    for prefix, fmt in (("_old_", old), ("_new_", new)):
        df = _match_columns(df, fmt, prefix)
        readings.append({"_matched": F.col(f"{prefix}matched")} | {f"_f_{out}": F.col(f"{prefix}{out}") for out in FIELD_COLUMNS})
    alike = reduce(Column.__and__, (was.eqNullSafe(now) for was, now in zip(*(r.values() for r in readings))))

    def outcome(reading: dict, before: bool, after: bool) -> Column:
        columns = reading | {"before": F.lit(before), "after": F.lit(after)}
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    was, now = readings
    rows = F.when(alike, F.array(outcome(was, True, True))).otherwise(F.array(outcome(was, True, False), outcome(now, False, True)))
    return _judged(df.select(*lines.columns, "_stripped", F.inline(rows)), [*lines.columns, "before", "after"], F.col("value"))


def _judged(df: DataFrame, keep: list, value: Column, with_format: bool = False) -> DataFrame:
    """Checks the captured texts of every line: the columns ``keep`` and those that ``classify_lines`` adds."""
    f = {out: F.col(f"_f_{out}") for out in FIELD_COLUMNS}
    typed = _typed(f)
    df = df.withColumns({f"_t_{k}": v for k, v in typed.items()})
    typed = {k: F.col(f"_t_{k}") for k in typed}
    df = df.withColumn("_reason", _reason(F.col("_matched"), f, typed, value))
    reason = F.col("_reason")
    valid = reason.isNull()
    outputs = [f[out].alias(out) for out in FIELD_COLUMNS]
    outputs.append(reason.alias("reason"))
    for k in ("ts", "offset_sec", "status_code", "bytes_sent", "latency_c"):
        outputs.append(F.when(valid, typed[k]).alias(k))
    if with_format:
        outputs.append(F.col("_format").alias("format"))
    # The one-element inline is an optimizer barrier: predicates on its output
    # stay above it, so the regex runs once per line.
    return df.select(*keep, F.inline(F.array(F.struct(*outputs))))


def with_window(events: DataFrame, width_hours: int = 1) -> DataFrame:
    """Adds ``window_start``: the event floored to ``width_hours`` in its own offset, as UTC."""
    epoch = F.unix_seconds(F.col("ts"))
    return events.withColumn(
        "window_start",
        epoch_to_ntz(window_start_epoch(epoch, F.col("offset_sec"), width_hours)),
    )


def event_columns(classified: DataFrame, width_hours: int = 1) -> DataFrame:
    """Adds the derived event columns to every line (null on rejected lines).

    ``endpoint`` (target before the first ``?``), ``status_category``,
    ``response_time_ms`` and ``window_start``.
    """
    df = classified.withColumns(
        {
            "endpoint": F.when(F.col("reason").isNull(), endpoint_of(F.col("target"))),
            "status_category": status_category(F.col("status_code")),
            "response_time_ms": F.col("latency_c") / 100.0,
        }
    )
    return with_window(df, width_hours)


def valid_events(classified: DataFrame, width_hours: int = 1) -> DataFrame:
    """Valid lines with their derived event columns and the internal latency."""
    return event_columns(classified.filter(F.col("reason").isNull()), width_hours)


def parsed_events(classified: DataFrame) -> DataFrame:
    """Typed request events, one per valid line, in the published column order."""
    return valid_events(classified).select(
        "ip",
        F.col("ts").alias("timestamp"),
        "method",
        "endpoint",
        "status_code",
        "status_category",
        "bytes_sent",
        "response_time_ms",
        "window_start",
        "log_date",
    )


def rejected_lines(classified: DataFrame, rejected_at: Column | None = None) -> DataFrame:
    """Dead-letter rows: the unstripped line cut to 500 characters, reason and date.

    ``rejected_at`` is stamped once per run when given (a literal timestamp).
    """
    cols = [
        truncate_raw_line(F.col("value")).alias("raw_line"),
        F.col("reason").alias("rejection_reason"),
        "log_date",
    ]
    if rejected_at is not None:
        cols.append(rejected_at.cast("timestamp_ntz").alias("rejected_at"))
    return classified.filter(F.col("reason").isNotNull()).select(*cols)


def extracted_fields(classified: DataFrame) -> DataFrame:
    """The seven captured texts of every line that fits the format."""
    return classified.filter(F.col("ip").isNotNull()).select(
        "log_date", "ip", "time_text", "method", "target", "status_text", "bytes_text", "seconds_text"
    )


def line_outcomes(classified: DataFrame) -> DataFrame:
    """One row per line: value, log_date and reason (null when valid)."""
    return classified.select("value", "log_date", "reason")


def multi_format_outcomes(lines: DataFrame, formats=None) -> DataFrame:
    """Every line against several formats: value, log_date, the fitting format and reason."""
    formats = formats or [COMMON_FORMAT, COMBINED_FORMAT]
    return classify_lines_multi(lines, formats).select("value", "log_date", "format", "reason")


def raw_event_search(lines: DataFrame, ip: str, start, end) -> DataFrame:
    """Valid events of one client address with ``start <= timestamp < end``, any file date.

    Lines that do not contain the address text cannot match, so a cheap
    substring filter runs before the regex.
    """
    candidates = lines.filter(F.col("value").contains(ip))
    events = parsed_events(classify_lines(candidates))
    return events.filter(
        (F.col("ip") == F.lit(ip))
        & (F.col("timestamp") >= F.lit(start).cast("timestamp"))
        & (F.col("timestamp") < F.lit(end).cast("timestamp"))
    )


# Reference statement of the classification in DuckDB SQL, over a view named
# access_lines.  It is a CTE prefix: ``classified`` has one row per line with
# log_date, the captured texts, the fitting format, reason, and for valid
# lines ts (UTC instant), off (offset seconds), st (status), b (bytes) and c
# (hundredths of a ms); ``events`` holds the valid lines as events.
COMMON_RE2 = r'(\S+)\s+-\s+-\s+\[([^\]]+)\]\s+"(\w+)\s+(\S+)\s+HTTP/[\d.]+"\s+(\d{3})\s+(\d+)\s+([\d.]+)'
COMBINED_RE2 = (
    r'(\S+)\s+-\s+-\s+\[([^\]]+)\]\s+"(\w+)\s+(\S+)\s+HTTP/[\d.]+"\s+(\d{3})\s+(\d+)\s+'
    r'"[^"]*"\s+"[^"]*"\s+([\d.]+)'
)
_FIELD_LIST = "['ip', 'time_text', 'method', 'target', 'status_text', 'bytes_text', 'seconds_text']"


def classification_sql(patterns) -> str:
    """The DuckDB CTE prefix for ``(name, RE2 pattern)`` formats tried in order."""
    oks = ", ".join(
        f"coalesce(regexp_full_match(s, '{p}'), false) AS ok{i}, regexp_extract(s, '^{p}$', {_FIELD_LIST}) AS f{i}"
        for i, (_, p) in enumerate(patterns)
    )
    any_ok = " OR ".join(f"ok{i}" for i in range(len(patterns)))
    pick = " ".join(f"WHEN ok{i} THEN f{i}" for i in range(len(patterns)))
    fmt = " ".join(f"WHEN ok{i} THEN '{n}'" for i, (n, _) in enumerate(patterns))
    return f"""
WITH lines AS (
    SELECT value, printf('%04d-%02d-%02d', year, month, day) AS log_date, delivery_id
    FROM access_lines
), stripped AS (
    SELECT *, trim(value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160)) AS s
    FROM lines
), tried AS (
    SELECT *, {oks} FROM stripped
), matched AS (
    SELECT value, log_date, delivery_id, s, s <> '' AND ({any_ok}) AS ok,
        CASE WHEN s <> '' THEN CASE {fmt} END END AS format, CASE {pick} END AS f
    FROM tried
), typed AS (
    SELECT value, log_date, delivery_id, s, ok, format,
        CASE WHEN ok THEN f.ip END AS ip,
        CASE WHEN ok THEN f.time_text END AS time_text,
        CASE WHEN ok THEN f.method END AS method,
        CASE WHEN ok THEN f.target END AS target,
        CASE WHEN ok THEN f.status_text END AS status_text,
        CASE WHEN ok THEN f.bytes_text END AS bytes_text,
        CASE WHEN ok THEN f.seconds_text END AS seconds_text,
        TRY_CAST(f.status_text AS INTEGER) AS st0,
        TRY_CAST(f.seconds_text AS DECIMAL(30, 12)) AS secs0,
        CASE WHEN regexp_full_match(f.time_text, '[0-9]{{1,2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}} (Z|[+-][0-9]{{2}}:?[0-9]{{2}})')
             THEN try_strptime(f.time_text, '%d/%b/%Y:%H:%M:%S %z') END AS ts0,
        TRY_CAST(f.bytes_text AS BIGINT) AS b0
    FROM matched
), classified AS (
    SELECT *,
        CASE
            WHEN value IS NULL OR s = '' THEN 'empty_line'
            WHEN NOT ok THEN 'pattern_mismatch'
            WHEN st0 IS NULL THEN 'invalid_field:status_not_integer=' || status_text
            WHEN st0 < 100 OR st0 > 599 THEN 'invalid_field:status=' || status_text
            WHEN secs0 IS NULL THEN 'invalid_field:response_time_not_float'
            WHEN secs0 < 0 THEN 'invalid_field:negative_response_time'
            WHEN ts0 IS NULL THEN 'invalid_field:unparseable_timestamp=' || time_text
            WHEN b0 IS NULL THEN 'invalid_field:bytes_not_integer=' || bytes_text
        END AS reason,
        ts0 AS ts,
        CASE WHEN ts0 IS NULL THEN NULL WHEN right(time_text, 1) = 'Z' THEN 0
             ELSE (CASE WHEN substr(split_part(time_text, ' ', 2), 1, 1) = '-' THEN -1 ELSE 1 END)
                  * (TRY_CAST(substr(split_part(time_text, ' ', 2), 2, 2) AS INTEGER) * 3600
                     + TRY_CAST(right(split_part(time_text, ' ', 2), 2) AS INTEGER) * 60)
        END AS off,
        st0 AS st,
        b0 AS b,
        CAST(round_even(secs0 * 1000, 2) * 100 AS BIGINT) AS c
    FROM typed
), events AS (
    SELECT ip, ts, method, split_part(target, '?', 1) AS endpoint, st AS status_code,
        CAST(st // 100 AS VARCHAR) || 'xx' AS status_category, b AS bytes_sent,
        c / 100.0 AS response_time_ms, c,
        make_timestamp((epoch(ts)::BIGINT - (((epoch(ts)::BIGINT + off) % 3600) + 3600) % 3600) * 1000000) AS window_start,
        log_date, off, delivery_id
    FROM classified WHERE reason IS NULL
)
"""


CLASSIFIED_LINES_CTE = classification_sql([("common_time", COMMON_RE2)])

CLASSIFY_LOG_LINES_SQL = CLASSIFIED_LINES_CTE + "SELECT value, log_date, reason FROM classified"

EXTRACT_LOG_FIELDS_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date, ip, time_text, method, target, status_text, bytes_text, seconds_text
FROM classified WHERE ok AND s <> ''
"""

PARSED_EVENTS_SQL = CLASSIFIED_LINES_CTE + """
SELECT ip, ts AS "timestamp", method, endpoint, status_code, status_category, bytes_sent,
    response_time_ms, window_start, log_date
FROM events
"""

REJECTED_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT substr(value, 1, 500) AS raw_line, reason AS rejection_reason, log_date
FROM classified WHERE reason IS NOT NULL
"""

MULTI_FORMAT_PARSE_SQL = classification_sql([("common_time", COMMON_RE2), ("combined_time", COMBINED_RE2)]) + """
SELECT value, log_date, CASE WHEN ok THEN format END AS format, reason FROM classified
"""

RAW_EVENT_SEARCH_SQL = CLASSIFIED_LINES_CTE + """
SELECT ip, ts AS "timestamp", method, endpoint, status_code, status_category, bytes_sent,
    response_time_ms, window_start, log_date
FROM events
WHERE ip = '100.64.23.7' AND ts >= TIMESTAMPTZ '2025-09-17 14:00:00+00' AND ts < TIMESTAMPTZ '2025-09-17 16:00:00+00'
"""

INGEST_DAY_PARTITION_SQL = "SELECT value, printf('%04d-%02d-%02d', year, month, day) AS log_date FROM access_lines"

HOURLY_RAW_PARTITIONS_SQL = CLASSIFIED_LINES_CTE + """
SELECT value, log_date,
    CASE WHEN reason IS NULL THEN CAST(hour(make_timestamp(
        (epoch(ts)::BIGINT - (((epoch(ts)::BIGINT + off) % 3600) + 3600) % 3600) * 1000000)) AS INTEGER) END AS hour
FROM classified
"""
