"""Clients that come back, from one small summary for each log date.

A theta sketch keeps the smallest hashes of a date's addresses. Sketches of two
dates can be intersected, so dates stay comparable after the raw lines are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.operators.classify import valid_events

# 2**16 hashes (0.5 MB) give 0.4% standard error; up to that many addresses are counted exactly.
LG_HASHES = 16


def client_summaries(classified: DataFrame) -> DataFrame:
    """``log_date`` and a mergeable ``clients`` sketch of its distinct addresses."""
    return valid_events(classified).groupBy("log_date").agg(F.theta_sketch_agg("ip", LG_HASHES).alias("clients"))


def returning_clients(summaries: DataFrame) -> DataFrame:
    """For each pair of dates, the earlier one's clients and how many of them the later one has too."""
    later = Window.orderBy("log_date").rowsBetween(1, Window.unboundedFollowing)
    # One short text for each date.
    pairs = summaries.select("log_date", F.collect_list("log_date").over(later).alias("later"))
    pairs = pairs.select("log_date", F.explode("later").alias("later_log_date"))
    second = summaries.select(F.col("log_date").alias("later_log_date"), F.col("clients").alias("later"))
    return pairs.join(summaries, "log_date").join(second, "later_log_date").select(
        *("log_date", "later_log_date"),
        F.theta_sketch_estimate("clients").alias("clients"),
        F.theta_sketch_estimate(F.theta_intersection("clients", "later")).alias("returning_clients"),
    )
