"""Shapes of lines that don't fit the log format, to see what servers write instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.functions.text import strip_line

# Bracketed and quoted items may hold white space, but must end at white space or with the line.
_ITEMS = r'(?U)\[[^\]]*\](?=\s|$)|"[^"]*"(?=\s|$)|\S+'


def line_shape(line: Column) -> Column:
    """A line's items as marks: ``[]`` bracketed, ``""`` quoted, ``-`` a lone hyphen, ``x`` anything else."""

    def mark(item: Column) -> Column:
        return (
            F.when(item.rlike(r"^\[[^\]]*\]$"), F.lit("[]"))
            .when(item.rlike('^"[^"]*"$'), F.lit('""'))
            .when(item == "-", item)
            .otherwise(F.lit("x"))
        )

    return F.array_join(F.transform(F.regexp_extract_all(strip_line(line), F.lit(_ITEMS), F.lit(0)), mark), " ")


def format_drift_report(classified: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each server's line shapes among the lines that fit no format, with when they came and an example.

    Lines are counted by file before they meet the delivery rows. A file
    without a delivery row has a null server.
    """
    lines = classified.where("reason = 'pattern_mismatch'")
    per_file = lines.groupBy("delivery_id", "log_date", line_shape(F.col("value")).alias("shape")).agg(
        F.count("*").alias("n"), F.any_value("value").alias("example")
    )
    named = per_file.join(deliveries.select("delivery_id", "server"), "delivery_id", "left")
    per_date = named.groupBy("server", "shape", "log_date").agg(F.sum("n").alias("n"), F.any_value("example").alias("example"))
    peak = F.min(F.struct((-F.col("n")).alias("less"), "log_date"))
    found = per_date.groupBy("server", "shape").agg(
        F.sum("n").alias("lines"),
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"),
        peak.alias("peak"),
        F.any_value("example").alias("example"),
    )
    return found.select(
        *("server", "shape", "lines", "first_log_date", "last_log_date"),
        F.col("peak.log_date").alias("peak_log_date"),
        (-F.col("peak.less")).alias("peak_lines"),
        "example",
    )
