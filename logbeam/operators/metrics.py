"""Traffic, error-rate and latency metrics over valid events.

Every measure is an exact aggregate finished with half-to-even rounding:

* counts and byte sums are plain ``count``/``sum`` (partial aggregation on
  the map side, so a hot key never reaches one task as raw rows);
* means are computed from the integer sum of hundredths of a millisecond;
* percentiles use Spark's exact ``percentile`` (linear interpolation at rank
  ``q * (n - 1)``), whose buffer holds one counter per distinct latency, not
  one entry per event.

The hourly error rate belongs to the hour and endpoint across status
classes, so it is repeated on every class row of that hour and endpoint.
It is computed from the already aggregated rows with a window, which needs
no join and shuffles only aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeam.functions.numeric import (
    mean_hundredths_2dp,
    percent_2dp,
    percentile_times_100,
    scaled_to_2dp,
    sum_hundredths,
)
from logbeam.operators.classify import CLASSIFIED_LINES_CTE, valid_events

METRIC_KEYS = ("log_date", "window_start", "endpoint", "status_category")


def is_error(status_code: Column | None = None) -> Column:
    """Status 400 and above (client and server errors) count as failed requests."""
    return (F.col("status_code") if status_code is None else status_code) >= 400


def by_latency(events: DataFrame, *keys: str) -> DataFrame:
    """One row per group and distinct latency: ``n`` requests, ``errors`` and ``bytes``.

    Exact percentiles are taken from these rows. Plain counts spill to disk and
    are combined before the shuffle, while a percentile's own buffer cannot, so
    it only ever gets each distinct latency once.
    """
    return events.groupBy(*keys, "latency_c").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("errors"), F.try_sum("bytes_sent").alias("bytes")
    )


def _hourly_partials(counted: DataFrame, keys, sides=("",)) -> DataFrame:
    return counted.groupBy(*keys).agg(*[
        column.alias(side + name)
        for side in sides
        for name, column in {
            "request_count": F.sum(f"{side}n"),
            "error_count": F.sum(f"{side}errors"),
            "latency_sum": sum_hundredths(F.col("latency_c"), F.col(f"{side}n")),
            "p95_x100": percentile_times_100(F.col("latency_c"), 0.95, F.col(f"{side}n")),
            "total_bytes": _total_bytes(f"{side}bytes"),
        }.items()
    ])


def _total_bytes(column: str) -> Column:
    """Bytes over all latencies; null if they exceed the range of ``bigint``, also within one latency."""
    return F.when(F.count_if(F.col(column).isNull()) == 0, F.try_sum(column))


def _measures(rate_keys: list, side: str = "") -> list:
    """The finished measures of ``_hourly_partials``."""
    w = Window.partitionBy(*rate_keys)
    return [
        F.col(f"{side}request_count").alias("request_count"),
        percent_2dp(F.sum(f"{side}error_count").over(w), F.sum(f"{side}request_count").over(w)).alias("error_rate"),
        mean_hundredths_2dp(F.col(f"{side}latency_sum"), F.col(f"{side}request_count")).alias("avg_response_ms"),
        scaled_to_2dp(F.col(f"{side}p95_x100")).alias("p95_response_ms"),
        F.col(f"{side}total_bytes").alias("total_bytes"),
    ]


def metrics_from_events(events: DataFrame, keys=METRIC_KEYS, rate_keys=None) -> DataFrame:
    """Metric rows per ``keys`` with the error rate shared over ``rate_keys``.

    ``rate_keys`` defaults to ``keys`` without ``status_category``.
    """
    return metrics_from_counts(by_latency(events, *keys), keys, rate_keys)


def metrics_from_counts(counted: DataFrame, keys=METRIC_KEYS, rate_keys=None) -> DataFrame:
    """The same from the rows of ``by_latency``, which may be counted by further keys."""
    keys = list(keys)
    rate_keys = list(rate_keys) if rate_keys is not None else [k for k in keys if k != "status_category"]
    return _hourly_partials(counted, keys).select(*keys, *_measures(rate_keys))


def metrics_before_and_after(outcomes: DataFrame) -> DataFrame:
    """Hourly metrics by two formats from one pass over the rows of ``classify_before_and_after``.

    The structs ``before`` and ``after`` hold the measures, and are null where a format has no such row.
    """
    counts = []
    for side in ("before", "after"):
        holds = F.col(side)
        counts += [
            F.count_if(holds).alias(f"{side}_n"),
            F.count_if(holds & is_error()).alias(f"{side}_errors"),
            F.try_sum(F.when(holds, F.col("bytes_sent")).otherwise(0)).alias(f"{side}_bytes"),
        ]
    counted = valid_events(outcomes).groupBy(*METRIC_KEYS, "latency_c").agg(*counts)
    rate_keys = [k for k in METRIC_KEYS if k != "status_category"]
    return _hourly_partials(counted, METRIC_KEYS, ("before_", "after_")).select(*METRIC_KEYS, *[
        F.when(F.col(f"{side}_request_count") > 0, F.struct(*_measures(rate_keys, f"{side}_"))).alias(side) for side in ("before", "after")
    ])


def hourly_metrics(classified: DataFrame, width_hours: int = 1) -> DataFrame:
    """Per date, window, endpoint and status class: count, error rate, mean, P95, bytes."""
    return metrics_from_events(valid_events(classified, width_hours))


def endpoint_error_rate(classified: DataFrame) -> DataFrame:
    """Per date, hour and endpoint: requests, failed requests and error rate."""
    ev = valid_events(classified)
    return ev.groupBy("log_date", "window_start", "endpoint").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(is_error()).alias("error_count"),
    ).withColumn("error_rate", percent_2dp(F.col("error_count"), F.col("request_count")))


def hourly_traffic_totals(classified: DataFrame) -> DataFrame:
    """Per date and hour, all endpoints together, recomputed from events."""
    keys = ("log_date", "window_start")
    g = _hourly_partials(by_latency(valid_events(classified), *keys), keys)
    return g.select(
        "log_date",
        "window_start",
        "request_count",
        percent_2dp(F.col("error_count"), F.col("request_count")).alias("error_rate"),
        scaled_to_2dp(F.col("p95_x100")).alias("p95_response_ms"),
        "total_bytes",
    )


def latency_percentiles(classified: DataFrame) -> DataFrame:
    """Exact median, P95 and P99 per metric group, from one shared buffer."""
    g = by_latency(valid_events(classified), *METRIC_KEYS).groupBy(*METRIC_KEYS).agg(
        F.sum("n").alias("request_count"),
        F.percentile(F.col("latency_c"), F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), F.col("n")).alias("_p"),
    )
    cols = []
    for i, name in enumerate(("p50_response_ms", "p95_response_ms", "p99_response_ms")):
        cols.append(scaled_to_2dp(F.rint(F.get(F.col("_p"), i) * 100).cast("long")).alias(name))
    return g.select(*METRIC_KEYS, "request_count", *cols)


def sample_size_warning(metrics: DataFrame, min_requests: int = 20) -> DataFrame:
    """Flags metric rows whose P95 rests on fewer than ``min_requests`` requests."""
    return metrics.select(
        *METRIC_KEYS,
        "request_count",
        "p95_response_ms",
        (F.col("request_count") < min_requests).alias("sample_size_warning"),
    )


def custom_window_metrics(classified: DataFrame, width_hours: int = 1) -> DataFrame:
    """The hourly metrics with windows of ``width_hours`` (a divisor of 24)."""
    if width_hours not in (1, 2, 3, 4, 6, 8, 12, 24):
        raise ValueError("window width must be a whole number of hours dividing 24")
    return hourly_metrics(classified, width_hours)


def daily_rollup(classified: DataFrame) -> DataFrame:
    """Daily metrics per UTC window date, endpoint and class, recomputed from events.

    Percentiles do not merge, so the day's P95 comes from all of the day's
    values, not from hourly P95s.
    """
    ev = valid_events(classified).withColumn("window_date", F.to_date("window_start"))
    keys = ["window_date", "endpoint", "status_category"]
    return metrics_from_events(ev, keys, ["window_date", "endpoint"])


def declared_aggregations(classified: DataFrame, declarations, keys=METRIC_KEYS) -> DataFrame:
    """Metrics named by a configuration list of ``(name, function, column)``.

    Functions: ``count``, ``sum``, ``mean``, ``min``, ``max``, ``error_rate``,
    ``count_distinct`` and ``percentile_<p>`` (``percentile_95``,
    ``percentile_99.9``).  Columns are event columns.  Latency
    results are exact then rounded half to even at two decimals; rates are
    percentages with two decimals.
    """
    ev = valid_events(classified)
    aggs = []
    post = []
    for name, func, column in declarations:
        latency = column == "response_time_ms"
        src = F.col("latency_c") if latency else F.col(column)
        if func == "count":
            aggs.append(F.count(F.lit(1)).alias(name))
            post.append(F.col(name))
        elif func == "sum":
            aggs.append(F.try_sum(src).alias(name))
            post.append((F.col(name) / 100.0).alias(name) if latency else F.col(name))
        elif func in ("min", "max"):
            aggs.append(getattr(F, func)(src).alias(name))
            post.append((F.col(name) / 100.0).alias(name) if latency else F.col(name))
        elif func == "mean":
            if latency:
                aggs.append(sum_hundredths(src).alias(f"_{name}_s"))
                aggs.append(F.count(src).alias(f"_{name}_n"))
                post.append(mean_hundredths_2dp(F.col(f"_{name}_s"), F.col(f"_{name}_n")).alias(name))
            else:
                aggs.append(F.avg(src).alias(name))
                post.append(F.col(name))
        elif func == "error_rate":
            # Shared over the keys without status_category, as in the hourly metrics.
            aggs.append(F.count_if(src >= 400).alias(f"_{name}_e"))
            aggs.append(F.count(src).alias(f"_{name}_n"))
            w = Window.partitionBy(*[k for k in keys if k != "status_category"])
            post.append(
                percent_2dp(F.sum(f"_{name}_e").over(w), F.sum(f"_{name}_n").over(w)).alias(name)
            )
        elif func == "count_distinct":
            aggs.append(F.count_distinct(src).alias(name))
            post.append(F.col(name))
        elif func.startswith("percentile_"):
            q = float(func.split("_", 1)[1]) / 100.0
            if not 0.0 <= q <= 1.0:
                raise ValueError(f"percentile out of range in {func!r}")
            aggs.append(F.percentile(src, F.lit(q)).alias(f"_{name}_p"))
            if latency:
                post.append(scaled_to_2dp(F.rint(F.col(f"_{name}_p") * 100).cast("long")).alias(name))
            else:
                post.append(F.col(f"_{name}_p").alias(name))
        else:
            raise ValueError(f"unknown aggregation function {func!r}")
    g = ev.groupBy(*keys).agg(*aggs)
    return g.select(*keys, *post)


# Who asks for an endpoint and what it costs to answer: measures that the hourly metrics lack.
DEFAULT_DECLARATIONS = (
    ("clients", "count_distinct", "ip"),
    ("largest_response_bytes", "max", "bytes_sent"),
    ("median_response_ms", "percentile_50", "response_time_ms"),
    ("slowest_response_ms", "max", "response_time_ms"),
)


# Reference statements in DuckDB SQL over the classified lines.
HOURLY_METRICS_SQL = CLASSIFIED_LINES_CTE + """
, g AS (
    SELECT log_date, window_start, endpoint, status_category, count(*) AS request_count,
        count(*) FILTER (WHERE status_code >= 400) AS errors, sum(c) AS csum,
        quantile_cont(c::DOUBLE, 0.95) AS p, sum(bytes_sent) AS total_bytes
    FROM events GROUP BY ALL
)
SELECT log_date, window_start, endpoint, status_category, request_count,
    round_even(100.0 * sum(errors) OVER w / sum(request_count) OVER w, 2) AS error_rate,
    round_even(csum / request_count, 0) / 100 AS avg_response_ms,
    round_even(round_even(p * 20, 0) / 20, 0) / 100 AS p95_response_ms,
    total_bytes
FROM g
WINDOW w AS (PARTITION BY log_date, window_start, endpoint)
"""

ENDPOINT_ERROR_RATE_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date, window_start, endpoint, count(*) AS request_count,
    count(*) FILTER (WHERE status_code >= 400) AS error_count,
    round_even(100.0 * count(*) FILTER (WHERE status_code >= 400) / count(*), 2) AS error_rate
FROM events GROUP BY ALL
"""

HOURLY_TRAFFIC_TOTALS_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date, window_start, count(*) AS request_count,
    round_even(100.0 * count(*) FILTER (WHERE status_code >= 400) / count(*), 2) AS error_rate,
    round_even(round_even(quantile_cont(c::DOUBLE, 0.95) * 20, 0) / 20, 0) / 100 AS p95_response_ms,
    sum(bytes_sent) AS total_bytes
FROM events GROUP BY ALL
"""

LATENCY_PERCENTILES_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date, window_start, endpoint, status_category, count(*) AS request_count,
    round_even(round_even(quantile_cont(c::DOUBLE, 0.50) * 100, 0) / 100, 0) / 100 AS p50_response_ms,
    round_even(round_even(quantile_cont(c::DOUBLE, 0.95) * 100, 0) / 100, 0) / 100 AS p95_response_ms,
    round_even(round_even(quantile_cont(c::DOUBLE, 0.99) * 100, 0) / 100, 0) / 100 AS p99_response_ms
FROM events GROUP BY ALL
"""

SAMPLE_SIZE_WARNING_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date, window_start, endpoint, status_category, count(*) AS request_count,
    round_even(round_even(quantile_cont(c::DOUBLE, 0.95) * 20, 0) / 20, 0) / 100 AS p95_response_ms,
    count(*) < 20 AS sample_size_warning
FROM events GROUP BY ALL
"""

DAILY_ROLLUP_SQL = CLASSIFIED_LINES_CTE + """
, g AS (
    SELECT CAST(window_start AS DATE) AS window_date, endpoint, status_category, count(*) AS request_count,
        count(*) FILTER (WHERE status_code >= 400) AS errors, sum(c) AS csum,
        quantile_cont(c::DOUBLE, 0.95) AS p, sum(bytes_sent) AS total_bytes
    FROM events GROUP BY ALL
)
SELECT window_date, endpoint, status_category, request_count,
    round_even(100.0 * sum(errors) OVER w / sum(request_count) OVER w, 2) AS error_rate,
    round_even(csum / request_count, 0) / 100 AS avg_response_ms,
    round_even(round_even(p * 20, 0) / 20, 0) / 100 AS p95_response_ms,
    total_bytes
FROM g
WINDOW w AS (PARTITION BY window_date, endpoint)
"""

# The default declared metric set equals the hourly metrics without bytes.
DECLARED_AGGREGATIONS_SQL = CLASSIFIED_LINES_CTE + """
SELECT log_date, window_start, endpoint, status_category, count(DISTINCT ip) AS clients,
    max(bytes_sent) AS largest_response_bytes,
    round_even(round_even(quantile_cont(c::DOUBLE, 0.50) * 100, 0) / 100, 0) / 100 AS median_response_ms,
    max(c) / 100 AS slowest_response_ms
FROM events GROUP BY ALL
"""
