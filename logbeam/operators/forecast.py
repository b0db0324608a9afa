"""Next-day hourly request forecast per endpoint, for capacity planning.

History is the hourly metric table (stored rows) overlaid with metrics
recomputed from raw lines, summed across status classes to requests per
endpoint, UTC date and UTC hour.  The forecast for each endpoint and hour of
the next day blends two seasonal averages: the mean of that hour over the
last ``days`` days (days without traffic count as zero) and the mean of
that hour on the same weekday over the last ``weeks`` weeks.  Everything
is one aggregation over the daily-hour counts; no per-endpoint loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.operators.metrics import HOURLY_METRICS_SQL


def hourly_requests(stored_metrics: DataFrame, recomputed_metrics: DataFrame) -> DataFrame:
    """Requests per endpoint, UTC date and hour; recomputed rows replace stored rows of the same key."""
    key = ["window_start", "endpoint", "status_category"]
    fresh = recomputed_metrics.groupBy(*key).agg(F.sum("request_count").alias("request_count"))
    stored = stored_metrics.select(*key, "request_count").join(fresh.select(*key), key, "left_anti")
    rows = stored.unionByName(fresh)
    return rows.groupBy(
        "endpoint",
        F.to_date("window_start").alias("day"),
        F.hour("window_start").alias("hour"),
    ).agg(F.sum("request_count").alias("requests"))


def forecast_next_day(counts: DataFrame, target: dt.date, days: int = 7, weeks: int = 4,
                      weight_recent: float = 0.5) -> DataFrame:
    """Forecast requests per endpoint and hour on ``target`` from the days before it."""
    t = F.lit(target)
    age = F.datediff(t, F.col("day"))
    recent = (age >= 1) & (age <= days)
    same_weekday = (age >= 7) & (age <= 7 * weeks) & (F.pmod(age, F.lit(7)) == 0)
    hist = counts.filter((age >= 1) & (age <= max(days, 7 * weeks)))
    g = hist.groupBy("endpoint", "hour").agg(
        (F.sum(F.when(recent, F.col("requests")).otherwise(0)) / days).alias("recent_mean"),
        (F.sum(F.when(same_weekday, F.col("requests")).otherwise(0)) / weeks).alias("weekday_mean"),
    )
    return g.select(
        t.alias("forecast_date"),
        F.col("hour").cast("int").alias("hour"),
        "endpoint",
        (weight_recent * F.col("recent_mean") + (1 - weight_recent) * F.col("weekday_mean")).alias(
            "forecast_requests"
        ),
        "recent_mean",
        "weekday_mean",
    )



# Reference statement in DuckDB SQL: the forecast for the day after the latest
# log date, from stored metric rows overlaid with recomputed hourly metrics.
TRAFFIC_FORECAST_SQL = "WITH hm AS (" + HOURLY_METRICS_SQL + """),
fresh AS (
    SELECT window_start, endpoint, status_category, sum(request_count) AS request_count FROM hm GROUP BY ALL
), stored AS (
    SELECT window_start, endpoint, status_category, request_count FROM metric_history m
    WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.window_start = m.window_start AND f.endpoint = m.endpoint
                      AND f.status_category = m.status_category)
), all_rows AS (SELECT * FROM stored UNION ALL SELECT * FROM fresh),
counts AS (
    SELECT endpoint, CAST(window_start AS DATE) AS day, hour(window_start) AS hour, sum(request_count) AS requests
    FROM all_rows GROUP BY ALL
), target AS (SELECT max(make_date(year, month, day)) + 1 AS d FROM access_lines),
hist AS (
    SELECT c.*, target.d - c.day AS age, target.d AS target_day FROM counts c, target
    WHERE target.d - c.day BETWEEN 1 AND 28
)
SELECT any_value(target_day) AS forecast_date, CAST(hour AS INTEGER) AS hour, endpoint,
    0.5 * (sum(CASE WHEN age <= 7 THEN requests ELSE 0 END) / 7)
        + 0.5 * (sum(CASE WHEN age % 7 = 0 THEN requests ELSE 0 END) / 4) AS forecast_requests,
    sum(CASE WHEN age <= 7 THEN requests ELSE 0 END) / 7 AS recent_mean,
    sum(CASE WHEN age % 7 = 0 THEN requests ELSE 0 END) / 4 AS weekday_mean
FROM hist GROUP BY hour, endpoint
"""
