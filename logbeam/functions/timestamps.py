"""Log timestamp parsing and event-time windows.

A log line writes its time as ``d/Mon/yyyy:H:M:S <offset>`` where the month is
an English abbreviation in any case and the offset is ``+hhmm``, ``-hhmm``,
``+hh:mm``, ``-hh:mm`` or ``Z`` (at most 18 hours).  Windows are floored in
the line's own offset, so ``09:05 +0530`` belongs to the window that starts at
``09:00 +0530`` = ``03:30`` UTC.  Window starts are returned as
``timestamp_ntz`` holding UTC wall time, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts: numeric offset without and with a colon ("Z" fits both).
TIME_LAYOUTS = ("d/MMM/yyyy:H:m:s XX", "d/MMM/yyyy:H:m:s XXX")

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Shape of a log time: one- or two-digit day and time fields, a four-digit
# year, then one space and Z or a numeric offset with or without a colon.
TIME_SHAPE = r"^\d{1,2}/[A-Za-z]{3}/\d{4}:\d{1,2}:\d{1,2}:\d{1,2} (Z|[+-]\d{2}:?\d{2})$"


def parse_log_time(text: Column) -> Column:
    """The instant written in a log time text, or null when it is not a real time.

    The shape check keeps the parser from accepting wider fields (a
    three-digit day) or a lower-case zone letter; the parser then rejects
    impossible dates and times and offsets beyond 18 hours.
    """
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(layout)) for layout in TIME_LAYOUTS])
    return F.when(text.rlike(TIME_SHAPE), parsed)


def offset_seconds(text: Column) -> Column:
    """UTC offset in seconds of a log time text that ``parse_log_time`` accepts.

    The offset is the last space-separated token: ``Z``, ``+hhmm`` or
    ``+hh:mm``.  Only meaningful where ``parse_log_time`` is not null.
    """
    tail = F.substring_index(text, " ", -1)
    sign = F.when(F.substr(tail, F.lit(1), F.lit(1)) == "-", -1).otherwise(1)
    hours = F.substr(tail, F.lit(2), F.lit(2)).try_cast("int")
    minutes = F.substr(tail, F.length(tail) - 1, F.lit(2)).try_cast("int")
    return F.when(tail.isin("Z", "+0000"), 0).otherwise(sign * (hours * 3600 + minutes * 60))


def epoch_to_ntz(seconds: Column) -> Column:
    """Whole epoch seconds to a ``timestamp_ntz`` of the UTC wall time."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def window_start_epoch(epoch_seconds: Column, offset: Column, width_hours: int = 1) -> Column:
    """Epoch second of the window start: floored to ``width_hours`` in the local offset.

    ``width_hours`` divides 24, so multiples of the width counted from the
    epoch in local time are also multiples counted from local midnight.
    """
    width = int(width_hours) * 3600
    return epoch_seconds - F.pmod(epoch_seconds + offset, F.lit(width))


def local_date(epoch_seconds: Column, offset: Column) -> Column:
    """The calendar date written in the line: the date of the local wall time."""
    return F.to_date(epoch_to_ntz(epoch_seconds + offset))


def date_text(year: Column, month: Column, day: Column) -> Column:
    """Partition integers to ``yyyy-MM-dd``."""
    # Formatting takes longer than finding the fields of a line, so usual dates are put together from their digits.
    usual = year.between(1000, 9999) & month.between(1, 12) & day.between(1, 31)
    digits = (year * 10000 + month * 100 + day).cast("string")
    text = F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2), F.lit("-"), F.substring(digits, 7, 2))
    return F.when(usual, text).otherwise(F.format_string("%04d-%02d-%02d", year, month, day))


def ntz_to_epoch(ts_ntz: Column) -> Column:
    """Whole epoch seconds of a ``timestamp_ntz`` read as UTC wall time."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts_ntz)
