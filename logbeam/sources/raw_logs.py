"""Raw log sources.

Two shapes of the same data are supported:

* raw text files laid out as ``<root>/year=YYYY/month=MM/day=DD/<server>.log``,
  read with ``spark.read.text`` and a fixed schema; only the partitions of
  the requested dates are listed and read;
* a table of lines already read (``value`` plus int ``year``, ``month``,
  ``day`` and the ``delivery_id`` of the file), where the date filter is
  pushed down to the Parquet scan.

Both give ``value`` (the line, untouched) and ``log_date`` (``yyyy-MM-dd``, the
partition date), and keep blank lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeam.functions.timestamps import date_text

RAW_TEXT_SCHEMA = "value string, year int, month int, day int"


class MissingLogDate(RuntimeError):
    """A requested date has no log files (or no lines)."""


def yesterday_utc() -> dt.date:
    return (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)).date()


def as_dates(dates: Iterable | None) -> list:
    """Normalises dates given as ``date`` or ``yyyy-MM-dd``; default is yesterday in UTC."""
    if dates is None:
        return [yesterday_utc()]
    out = []
    for d in dates:
        out.append(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))
    return sorted(set(out))


def date_range(first, last) -> list:
    first = as_dates([first])[0]
    last = as_dates([last])[0]
    if last < first:
        raise ValueError(f"empty date range {first}..{last}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def partition_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def with_log_date(df: DataFrame) -> DataFrame:
    """Adds ``log_date`` from the ``year``, ``month``, ``day`` partition columns."""
    return df.withColumn("log_date", date_text(F.col("year"), F.col("month"), F.col("day")))


def read_raw_text(spark: SparkSession, root: str, dates: Iterable | None = None) -> DataFrame:
    """Lines of the requested dates' text files, blank lines included.

    Reads exactly the requested partition directories (no listing of the
    whole history).  Raises ``MissingLogDate`` naming every requested date
    whose directory does not exist.  Returns ``value`` and ``log_date``.
    """
    days = as_dates(dates)
    paths = [partition_path(root, d) for d in days]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for d, p in zip(days, paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        if not path.getFileSystem(conf).exists(path):
            missing.append(d.isoformat())
    if missing:
        raise MissingLogDate(f"no log files for {', '.join(missing)}")
    df = (
        spark.read.schema(RAW_TEXT_SCHEMA)
        .option("basePath", root)
        .option("recursiveFileLookup", "false")
        .text(paths)
    )
    return with_log_date(df).select("value", "log_date")


def _date_filter(days: list) -> Column:
    cond = F.lit(False)
    for d in days:
        cond = cond | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return cond


def lines_for_dates(access_lines: DataFrame, dates: Iterable | None = None, extra: tuple = ("delivery_id",)) -> DataFrame:
    """Lines of the requested dates from a table of lines (all dates when ``dates`` is ``"all"``).

    The date predicate is on the ``year``, ``month`` and ``day`` columns, so
    it reaches the scan as pushed filters (and as partition pruning when the
    table is partitioned by them).
    """
    df = access_lines
    if dates != "all":
        df = df.filter(_date_filter(as_dates(dates)))
    keep = [c for c in extra if c in access_lines.columns]
    return with_log_date(df).select("value", "log_date", *keep)


def require_dates(lines: DataFrame, dates: Iterable) -> None:
    """Raises ``MissingLogDate`` for requested dates that have no line.

    One small aggregate: the distinct dates present among the selected lines.
    """
    wanted = {d.isoformat() for d in as_dates(dates)}
    present = {r[0] for r in lines.select("log_date").distinct().collect()}
    missing = sorted(wanted - present)
    if missing:
        raise MissingLogDate(f"no log files for {', '.join(missing)}")


def dates_present(lines: DataFrame) -> list:
    """Sorted distinct ``log_date`` values (one row per date reaches the driver)."""
    return sorted(r[0] for r in lines.select("log_date").distinct().collect())
