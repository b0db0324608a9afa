"""Taking clients' addresses out of stored tables when they ask for it.

Requests stay, so no metric changes: only the address in a line becomes ``-``.
Rows of top lists exist for their address alone and go.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ERASED = "-"


def address_pattern(addresses: Sequence[str]) -> str:
    """A pattern that finds each address in any case, but not within a longer one.

    An address is part of a longer one if a digit (IPv6: a hex digit) stands next
    to it or behind one separator. Other spellings of an IPv6 address aren't found.
    """
    if not addresses or not all(addresses):
        raise ValueError("give at least one address, and no empty ones")
    found = []
    # The longest first, as the first alternative that fits is taken.
    for address in sorted(set(addresses), key=lambda a: (-len(a), a)):
        digit, separator = ("[0-9a-f]", ":") if ":" in address else ("[0-9]", r"\.")
        found.append(f"(?<!{digit})(?<!{digit}{separator}){re.escape(address)}(?!{separator}?{digit})")
    return "(?i)" + "|".join(found)


@dataclass(frozen=True)
class ErasedTable:
    """A table without the addresses: untouched dates as they were, the others rewritten in ``folder``.

    ``changes`` has one row per date with a change: ``log_date``, ``rows_changed`` and ``rows_removed``.
    """

    original: DataFrame
    folder: str
    changes: DataFrame

    def read(self) -> DataFrame:
        rewritten = self.original.sparkSession.read.schema(self.original.schema).parquet(f"{self.folder}/rows")
        date = self.changes.select(F.col("log_date").alias("_date"))
        untouched = self.original.join(date, F.col("log_date").eqNullSafe(F.col("_date")), "left_anti")
        return untouched.select(*self.original.columns).unionByName(rewritten)


def _rewrite(table: DataFrame, touched: Column, marked, folder: str) -> ErasedTable:
    """Stores the dates of ``table`` that have a ``touched`` row.

    ``marked`` gives those dates' rows with the columns ``_changed`` and ``_kept``.
    """
    spark = table.sparkSession
    # At most one row per date of data, so the dates fit into a filter.
    dates = [r[0] for r in table.where(touched).select("log_date").distinct().collect()]
    date = F.col("log_date")
    in_dates = date.isin([d for d in dates if d is not None])
    marked(table.where(in_dates | date.isNull() if None in dates else in_dates)).write.partitionBy("log_date").parquet(f"{folder}/marked")
    schema = table.withColumn("_changed", F.lit(True)).withColumn("_kept", F.lit(True)).schema
    rows = spark.read.schema(schema).parquet(f"{folder}/marked")
    rows.where("_kept").select(*table.columns).write.partitionBy("log_date").parquet(f"{folder}/rows")
    rows.groupBy("log_date").agg(
        F.count_if("_changed").alias("rows_changed"), F.count_if(~F.col("_kept")).alias("rows_removed")
    ).write.parquet(f"{folder}/changes")
    return ErasedTable(table, folder, spark.read.schema("log_date string, rows_changed bigint, rows_removed bigint").parquet(f"{folder}/changes"))


def erase_from_lines(lines: DataFrame, addresses: Sequence[str], folder: str) -> ErasedTable:
    """Raw lines (``value``, ``log_date``) with the addresses replaced; every line stays."""
    pattern = F.lit(address_pattern(addresses))
    found = F.coalesce(F.regexp_like("value", pattern), F.lit(False))

    def marked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_changed", found).withColumn("_kept", F.lit(True)).withColumn("value", F.regexp_replace("value", pattern, F.lit(ERASED)))

    return _rewrite(lines, found, marked, folder)


def erase_from_dead_letters(dead_letters: DataFrame, addresses: Sequence[str], folder: str) -> ErasedTable:
    """Dead letters with the addresses replaced in line and reason.

    Where that makes lines of one date equal, the one with the smallest reason
    stays, and of several such the one rejected first.
    """
    pattern = F.lit(address_pattern(addresses))
    texts = ("raw_line", "rejection_reason")
    found = F.coalesce(F.regexp_like(texts[0], pattern), F.lit(False)) | F.coalesce(F.regexp_like(texts[1], pattern), F.lit(False))

    def marked(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_changed", found).withColumns({c: F.regexp_replace(c, pattern, F.lit(ERASED)) for c in texts})
        equal = Window.partitionBy("raw_line", "log_date")
        first = F.row_number().over(equal.orderBy("rejection_reason", F.col("rejected_at").asc_nulls_last())) == 1
        return rows.withColumn("_kept", first | ~F.max("_changed").over(equal))

    return _rewrite(dead_letters, found, marked, folder)


def erase_from_top_ips(top_ips: DataFrame, addresses: Sequence[str], folder: str) -> ErasedTable:
    """Top lists without the rows of the addresses; other rows keep their place."""
    found = F.coalesce(F.lower("ip").isin([a.lower() for a in addresses]), F.lit(False))
    return _rewrite(top_ips, found, lambda rows: rows.withColumn("_changed", F.lit(False)).withColumn("_kept", ~found), folder)
