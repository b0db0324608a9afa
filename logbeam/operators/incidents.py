"""Outages: runs of adjacent hours in which an endpoint failed too often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.functions.numeric import percent_2dp
from logbeam.operators.classify import CLASSIFIED_LINES_CTE, valid_events


def incident_report(classified: DataFrame, threshold: int = 25, min_requests: int = 20) -> DataFrame:
    """One row per outage with its length, failed requests, clients hit and main status code.

    A window fails when more than ``threshold`` percent of its requests do;
    failing windows at most an hour apart form one incident. Requests are
    counted once, with client and status kept for failed ones only, so a busy
    healthy hour is a single row; every later step reads those counts.
    """
    failed = F.col("status_code") >= 400
    counts = (
        valid_events(classified)
        .groupBy("endpoint", "window_start", F.when(failed, F.col("ip")).alias("ip"), F.when(failed, F.col("status_code")).alias("status"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    windows = counts.groupBy("endpoint", "window_start").agg(
        F.sum("n").alias("requests"), F.sum(F.when(F.col("status").isNotNull(), F.col("n")).otherwise(0)).alias("errors")
    )
    by_time = Window.partitionBy("endpoint").orderBy("window_start")
    hour = F.expr("interval 1 hour")
    opens = F.coalesce(F.col("window_start") > F.lag("window_start").over(by_time) + hour, F.lit(True))
    failing = (
        windows.where(F.col("errors") * 100 > F.col("requests") * threshold)
        .withColumn("opened", F.when(opens, F.col("window_start")))
        .withColumn("started_at", F.last("opened", ignorenulls=True).over(by_time))
    )
    key = ["endpoint", "started_at"]
    incidents = failing.groupBy(*key).agg(
        (F.max("window_start") + hour).alias("ended_at"),
        F.count(F.lit(1)).alias("failing_windows"),
        F.sum("requests").alias("request_count"),
        F.sum("errors").alias("error_count"),
        F.max(percent_2dp(F.col("errors"), F.col("requests"))).alias("peak_error_rate"),
    )
    errors = counts.where("status is not null").join(failing.select("endpoint", "window_start", "started_at"), ["endpoint", "window_start"])
    clients = errors.groupBy(*key).agg(F.count_distinct("ip").alias("affected_ips"))
    statuses = errors.groupBy(*key, "status").agg(F.sum("n").alias("n"))
    main = statuses.groupBy(*key).agg(F.min(F.struct(-F.col("n"), "status")).getField("status").cast("int").alias("main_status"))
    found = incidents.where(F.col("request_count") >= min_requests).join(clients, key).join(main, key)
    return found.select(
        *key, "ended_at", "failing_windows", "request_count", "error_count", "affected_ips", "main_status", "peak_error_rate"
    )


INCIDENT_REPORT_SQL = CLASSIFIED_LINES_CTE + """
, w AS (
    SELECT endpoint, window_start, count(*) AS n, count(*) FILTER (WHERE status_code >= 400) AS e
    FROM events GROUP BY ALL
), f AS (
    SELECT *, lag(window_start) OVER (PARTITION BY endpoint ORDER BY window_start) AS before FROM w WHERE 100 * e > 25 * n
), i AS (
    SELECT *, sum(CASE WHEN window_start <= before + INTERVAL 1 HOUR THEN 0 ELSE 1 END)
        OVER (PARTITION BY endpoint ORDER BY window_start) AS k FROM f
), s AS (
    SELECT i.endpoint, k, ip, status_code FROM i JOIN events v ON v.endpoint = i.endpoint AND v.window_start = i.window_start
    WHERE status_code >= 400
), c AS (SELECT endpoint, k, status_code, count(*) AS m FROM s GROUP BY ALL),
t AS (SELECT endpoint, k, first(status_code ORDER BY m DESC, status_code) AS main_status FROM c GROUP BY ALL),
a AS (SELECT endpoint, k, count(DISTINCT ip) AS affected_ips FROM s GROUP BY ALL),
g AS (
    SELECT endpoint, k, min(window_start) AS started_at, max(window_start) + INTERVAL 1 HOUR AS ended_at,
        count(*) AS failing_windows, sum(n) AS request_count, sum(e) AS error_count,
        max(round_even(100.0 * e / n, 2)) AS peak_error_rate
    FROM i GROUP BY ALL HAVING sum(n) >= 20
)
SELECT endpoint, started_at, ended_at, failing_windows, request_count, error_count, affected_ips,
    CAST(main_status AS INTEGER) AS main_status, peak_error_rate
FROM g JOIN a USING (endpoint, k) JOIN t USING (endpoint, k)
"""
