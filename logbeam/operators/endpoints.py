"""Per-endpoint measures: daily traffic, method mix, rankings and regressions.

Endpoints are compared exactly (case, trailing slashes and encodings
matter) except in ``endpoint_spelling_variants``, which exists to find the
spellings that would merge under a normal form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.functions.numeric import (
    mean_hundredths_2dp,
    percent_2dp,
    percentile_times_100,
    scaled_to_2dp,
    scaled_to_double,
    sum_hundredths,
)
from logbeam.functions.endpoint_text import normal_endpoint
from logbeam.functions.text import status_category
from logbeam.functions.timestamps import ntz_to_epoch
from logbeam.operators.classify import CLASSIFIED_LINES_CTE, valid_events
from logbeam.operators.clients import rank_top
from logbeam.operators.metrics import by_latency, is_error


def endpoint_daily_traffic(classified: DataFrame) -> DataFrame:
    """Per log date and endpoint: requests, distinct clients, bytes, error rate, mean latency."""
    ev = valid_events(classified)
    g = ev.groupBy("log_date", "endpoint").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.try_sum("bytes_sent").alias("total_bytes"),
        F.count_if(is_error()).alias("_err"),
        sum_hundredths(F.col("latency_c")).alias("_lat"),
    )
    return g.select(
        "log_date",
        "endpoint",
        "request_count",
        "distinct_ips",
        "total_bytes",
        percent_2dp(F.col("_err"), F.col("request_count")).alias("error_rate"),
        mean_hundredths_2dp(F.col("_lat"), F.col("request_count")).alias("avg_response_ms"),
    )


def method_mix(classified: DataFrame) -> DataFrame:
    """Per log date, endpoint and HTTP method: requests and share of the endpoint's day."""
    ev = valid_events(classified)
    g = ev.groupBy("log_date", "endpoint", "method").agg(F.count(F.lit(1)).alias("request_count"))
    w = Window.partitionBy("log_date", "endpoint")
    return g.withColumn("share", percent_2dp(F.col("request_count"), F.sum("request_count").over(w)))


def status_code_distribution(classified: DataFrame) -> DataFrame:
    """Per log date and exact status code: requests and share of the day's valid requests."""
    ev = valid_events(classified)
    g = ev.groupBy("log_date", "status_code").agg(F.count(F.lit(1)).alias("request_count"))
    w = Window.partitionBy("log_date")
    return g.select(
        "log_date",
        "status_code",
        status_category(F.col("status_code")).alias("status_category"),
        "request_count",
        percent_2dp(F.col("request_count"), F.sum("request_count").over(w)).alias("share"),
    )


def top_endpoints_daily(classified: DataFrame, n: int = 10) -> DataFrame:
    """Each date's ``n`` endpoints with the most valid requests (ties by endpoint)."""
    ev = valid_events(classified)
    g = ev.groupBy("log_date", "endpoint").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(is_error()).alias("_err"),
        sum_hundredths(F.col("latency_c")).alias("_lat"),
    )
    ranked = rank_top(g, ["log_date"], [F.desc("request_count"), F.asc("endpoint")], n)
    return ranked.select(
        "log_date",
        F.col("rank").cast("int").alias("rank"),
        "endpoint",
        "request_count",
        percent_2dp(F.col("_err"), F.col("request_count")).alias("error_rate"),
        mean_hundredths_2dp(F.col("_lat"), F.col("request_count")).alias("avg_response_ms"),
    )


def slowest_endpoints(classified: DataFrame, n: int = 10, min_requests: int = 20) -> DataFrame:
    """Each date's ``n`` endpoints with the highest exact P95 among those with enough requests."""
    keys = ["log_date", "endpoint"]
    g = by_latency(valid_events(classified), *keys).groupBy(*keys).agg(
        F.sum("n").alias("request_count"),
        percentile_times_100(F.col("latency_c"), 0.95, F.col("n")).alias("_p95"),
    ).filter(F.col("request_count") >= min_requests)
    ranked = rank_top(g, ["log_date"], [F.desc("_p95"), F.asc("endpoint")], n)
    return ranked.select(
        "log_date",
        F.col("rank").cast("int").alias("rank"),
        "endpoint",
        "request_count",
        scaled_to_2dp(F.col("_p95")).alias("p95_response_ms"),
    )


def _daily_endpoint_p95(classified: DataFrame) -> DataFrame:
    ev = valid_events(classified).withColumn("window_date", F.to_date("window_start"))
    keys = ["window_date", "endpoint"]
    return by_latency(ev, *keys).groupBy(*keys).agg(
        F.sum("n").alias("request_count"),
        scaled_to_double(percentile_times_100(F.col("latency_c"), 0.95, F.col("n"))).alias("p95_response_ms"),
    )


def latency_regression(classified: DataFrame) -> DataFrame:
    """Day-over-day change of each endpoint's exact daily P95 (UTC window dates).

    Each endpoint's days are compared in order, so the lines are parsed once;
    a day whose previous day has no requests is left out.
    """
    d = _daily_endpoint_p95(classified)
    days = Window.partitionBy("endpoint").orderBy("window_date")
    before = F.lag("window_date").over(days) == F.date_sub("window_date", 1)
    d = d.withColumn("previous_p95_ms", F.when(before, F.lag("p95_response_ms").over(days)))
    j = d.where("previous_p95_ms is not null")
    return j.select(
        "window_date",
        "endpoint",
        "request_count",
        "p95_response_ms",
        "previous_p95_ms",
        F.when(F.col("previous_p95_ms") != 0, F.col("p95_response_ms") / F.col("previous_p95_ms")).alias("ratio"),
    )


def error_spike_windows(
    classified: DataFrame, min_requests: int = 20, min_baseline: int = 24, hours: int = 168, sigmas: float = 3.0
) -> DataFrame:
    """Hour windows whose error rate exceeds the endpoint's prior week by ``sigmas`` sample SDs.

    Aggregates to one row per window and endpoint first; the baseline is a
    range window over the endpoint's earlier window starts.
    """
    ev = valid_events(classified)
    g = ev.groupBy("window_start", "endpoint").agg(
        F.count(F.lit(1)).alias("request_count"),
        (F.count_if(is_error()) * 100.0 / F.count(F.lit(1))).alias("error_rate"),
    )
    g = g.withColumn("_t", ntz_to_epoch(F.col("window_start")))
    w = Window.partitionBy("endpoint").orderBy("_t").rangeBetween(-hours * 3600, -1)
    g = g.select(
        "window_start",
        "endpoint",
        "request_count",
        "error_rate",
        F.count("error_rate").over(w).cast("int").alias("baseline_windows"),
        F.avg("error_rate").over(w).alias("baseline_mean"),
        F.stddev_samp("error_rate").over(w).alias("baseline_std"),
        F.min("error_rate").over(w).alias("_low"),
        F.max("error_rate").over(w).alias("_high"),
    )
    # A baseline of equal rates has no spread; comparing with the rate itself avoids rounding noise in its mean.
    limit = F.when(F.col("_low") == F.col("_high"), F.col("_high")).otherwise(F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    return g.filter(
        (F.col("request_count") >= min_requests)
        & (F.col("baseline_windows") >= min_baseline)
        & (F.col("error_rate") > limit)
    ).drop("_low", "_high")


def endpoint_spelling_variants(classified: DataFrame) -> DataFrame:
    """Normal forms of endpoints that have two or more raw spellings, with their traffic.

    Events are first counted per raw spelling; the Python normal form then
    runs once per distinct spelling, not once per event.
    """
    per_spelling = valid_events(classified).groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))
    norm = per_spelling.withColumn("normal_endpoint", normal_endpoint(F.col("endpoint")))
    g = norm.groupBy("normal_endpoint").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("request_count"),
    )
    return g.filter(F.col("spellings") >= 2)


ENDPOINT_DAILY_TRAFFIC_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date, endpoint, count(*) AS request_count, count(DISTINCT ip) AS distinct_ips,
    sum(bytes_sent) AS total_bytes,
    round_even(100.0 * count(*) FILTER (WHERE status_code >= 400) / count(*), 2) AS error_rate,
    round_even(sum(c) / count(*), 0) / 100 AS avg_response_ms
FROM events GROUP BY log_date, endpoint
"""

METHOD_MIX_SQL = CLASSIFIED_LINES_CTE + """
, g AS (SELECT log_date, endpoint, method, count(*) AS request_count FROM events GROUP BY ALL)
SELECT log_date, endpoint, method, request_count,
    round_even(100.0 * request_count / sum(request_count) OVER (PARTITION BY log_date, endpoint), 2) AS share
FROM g
"""

STATUS_CODE_DISTRIBUTION_SQL = CLASSIFIED_LINES_CTE + """
, g AS (SELECT log_date, status_code, count(*) AS request_count FROM events GROUP BY ALL)
SELECT log_date, status_code, CAST(status_code // 100 AS VARCHAR) || 'xx' AS status_category, request_count,
    round_even(100.0 * request_count / sum(request_count) OVER (PARTITION BY log_date), 2) AS share
FROM g
"""

TOP_ENDPOINTS_DAILY_SQL = CLASSIFIED_LINES_CTE + """
, g AS (
    SELECT log_date, endpoint, count(*) AS request_count,
        round_even(100.0 * count(*) FILTER (WHERE status_code >= 400) / count(*), 2) AS error_rate,
        round_even(sum(c) / count(*), 0) / 100 AS avg_response_ms
    FROM events GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY request_count DESC, endpoint) AS rank FROM g)
SELECT log_date, CAST(rank AS INTEGER) AS rank, endpoint, request_count, error_rate, avg_response_ms
FROM r WHERE rank <= 10
"""

SLOWEST_ENDPOINTS_SQL = CLASSIFIED_LINES_CTE + """
, g AS (
    SELECT log_date, endpoint, count(*) AS request_count, round_even(quantile_cont(c::DOUBLE, 0.95) * 20, 0) / 20 AS p
    FROM events GROUP BY ALL HAVING count(*) >= 20
), r AS (SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY p DESC, endpoint) AS rank FROM g)
SELECT log_date, CAST(rank AS INTEGER) AS rank, endpoint, request_count, round_even(p, 0) / 100 AS p95_response_ms
FROM r WHERE rank <= 10
"""

LATENCY_REGRESSION_SQL = CLASSIFIED_LINES_CTE + """
, d AS (
    SELECT CAST(window_start AS DATE) AS window_date, endpoint, count(*) AS request_count,
        round_even(quantile_cont(c::DOUBLE, 0.95) * 20, 0) / 2000 AS p95
    FROM events GROUP BY ALL
)
SELECT a.window_date, a.endpoint, a.request_count, a.p95 AS p95_response_ms, b.p95 AS previous_p95_ms,
    CASE WHEN b.p95 <> 0 THEN a.p95 / b.p95 END AS ratio
FROM d a JOIN d b ON b.endpoint = a.endpoint AND b.window_date = a.window_date - 1
"""

ERROR_SPIKE_WINDOWS_SQL = CLASSIFIED_LINES_CTE + """
, g AS (
    SELECT window_start, endpoint, count(*) AS request_count,
        count(*) FILTER (WHERE status_code >= 400) * 100.0 / count(*) AS error_rate
    FROM events GROUP BY ALL
), b AS (
    SELECT g.window_start, g.endpoint, any_value(g.request_count) AS request_count, any_value(g.error_rate) AS error_rate,
        count(p.error_rate) AS n, avg(p.error_rate) AS m, stddev_samp(p.error_rate) AS sd
    FROM g LEFT JOIN g AS p ON p.endpoint = g.endpoint
        AND p.window_start >= g.window_start - INTERVAL 168 HOUR AND p.window_start < g.window_start
    GROUP BY g.window_start, g.endpoint
)
SELECT window_start, endpoint, request_count, CAST(error_rate AS DOUBLE) AS error_rate, CAST(n AS INTEGER) AS baseline_windows,
    m AS baseline_mean, sd AS baseline_std
FROM b WHERE request_count >= 20 AND n >= 24 AND error_rate > m + 3 * sd
"""
