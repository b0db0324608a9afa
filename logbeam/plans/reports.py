"""Dashboard and verification queries over the stored result tables.

These read the stored tables as they are (filters reach the Parquet scan as
pushed predicates) and compare them with metrics recomputed from raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam import schemas
from logbeam.operators.metrics import HOURLY_METRICS_SQL, METRIC_KEYS
from logbeam.session import checkpoint_dir

METRIC_COLUMNS = [f.name for f in schemas.HOURLY_METRICS_TABLE.fields]


def metrics_by_time_range(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """Stored metric rows with ``start <= window_start <= end`` (UTC wall times; open when None)."""
    df = metrics
    if start is not None:
        df = df.filter(F.col("window_start") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("window_start") <= F.lit(end).cast("timestamp_ntz"))
    return df.select(*METRIC_COLUMNS)


def metrics_by_endpoint(metrics: DataFrame, endpoint: str = "/api/v2/checkout") -> DataFrame:
    """Stored metric rows of one endpoint, compared exactly."""
    return metrics.filter(F.col("endpoint") == F.lit(endpoint)).select(*METRIC_COLUMNS)


def metrics_by_status(metrics: DataFrame, category: str = "5xx") -> DataFrame:
    """Stored metric rows of one status class."""
    return metrics.filter(F.col("status_category") == F.lit(category)).select(*METRIC_COLUMNS)


def metrics_preview(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` stored metric rows by window, endpoint and class, seven columns."""
    order = ["window_start", "endpoint", "status_category"]
    top = metrics.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "window_start",
        "endpoint",
        "status_category",
        "request_count",
        "error_rate",
        "avg_response_ms",
        "p95_response_ms",
    )


def busiest_ips(top_ips: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest stored top-IP rows over all dates."""
    order = [F.desc("request_count"), F.asc("ip"), F.asc("log_date")]
    top = top_ips.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "ip",
        "request_count",
        "unique_endpoints",
        "log_date",
    )


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Adds a 1-based rank over the whole frame without gathering it into one task.

    The rows are range-partitioned on the sort order (a distributed sort),
    numbered within each range, and shifted by the row counts of the ranges
    before it; only one count per range reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    # Checkpointed so the range sizes and the numbering read the same rows.
    ranged = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    # One row per range: a broadcast of known, small size.
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    within = Window.partitionBy("_part").orderBy(*order)
    out = ranged.withColumn("_local", F.row_number().over(within)).join(F.broadcast(offset_df), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")


def stored_rejection_breakdown(dead_letters: DataFrame) -> DataFrame:
    """Stored dead letters per full reason over all dates, most frequent first.

    Reasons carry the offending text, so their number is not bounded; the
    rank is computed with a distributed sort rather than one global window.
    """
    g = dead_letters.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("stored_count"))
    return global_rank(g, [F.desc("stored_count"), F.asc("rejection_reason")])


def table_row_counts(tables: dict) -> DataFrame:
    """Row counts of named tables, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics_reconciliation(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every difference between stored and recomputed metrics of the same log dates.

    Recomputed values are compared as decimals with two places, the stored
    representation.
    """
    s = stored.select(
        *METRIC_KEYS,
        F.col("request_count").alias("s_n"),
        F.col("total_bytes").alias("s_b"),
        F.col("error_rate").cast("decimal(18,2)").alias("s_e"),
        F.col("avg_response_ms").cast("decimal(18,2)").alias("s_a"),
        F.col("p95_response_ms").cast("decimal(18,2)").alias("s_p"),
    )
    r = recomputed.select(
        *METRIC_KEYS,
        F.col("request_count").alias("r_n"),
        F.col("total_bytes").alias("r_b"),
        F.col("error_rate").cast("decimal(18,2)").alias("r_e"),
        F.col("avg_response_ms").cast("decimal(18,2)").alias("r_a"),
        F.col("p95_response_ms").cast("decimal(18,2)").alias("r_p"),
    )
    j = s.join(r, list(METRIC_KEYS), "full_outer")
    same = (
        (F.col("s_n") == F.col("r_n"))
        & (F.col("s_b") == F.col("r_b"))
        & (F.col("s_e") == F.col("r_e"))
        & (F.col("s_a") == F.col("r_a"))
        & (F.col("s_p") == F.col("r_p"))
    )
    status = (
        F.when(F.col("r_n").isNull(), F.lit("only_stored"))
        .when(F.col("s_n").isNull(), F.lit("only_recomputed"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.select(
        *METRIC_KEYS,
        status.alias("status"),
        F.col("s_n").alias("stored_count"),
        F.col("r_n").alias("recomputed_count"),
    )


def late_overwrite_audit(metrics: DataFrame) -> DataFrame:
    """Metric keys produced under two or more log dates, with first and last dates and counts."""
    key = ["window_start", "endpoint", "status_category"]
    g = metrics.groupBy(*key).agg(
        F.count_distinct("log_date").cast("int").alias("log_dates"),
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"),
        F.min_by("request_count", "log_date").alias("first_request_count"),
        F.max_by("request_count", "log_date").alias("last_request_count"),
    )
    return g.filter(F.col("log_dates") >= 2)


def retention_counts(access_lines: DataFrame, dead_letters: DataFrame, metrics: DataFrame, as_of="2025-10-15") -> DataFrame:
    """Rows before, removed and kept per table under the retention policy at ``as_of``.

    Raw lines expire after 90 days (by partition date), dead letters after
    30 days (by log date), metrics after two years (by the UTC date of the
    window start).
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    raw_limit = as_of - dt.timedelta(days=90)
    dl_limit = as_of - dt.timedelta(days=30)
    metric_limit = _years_before(as_of, 2)
    raw_date = F.make_date("year", "month", "day")
    parts = [
        _counts("access_lines", access_lines, raw_date < F.lit(raw_limit)),
        _counts("dead_letter_history", dead_letters, F.to_date("log_date") < F.lit(dl_limit)),
        _counts("metric_history", metrics, F.to_date("window_start") < F.lit(metric_limit)),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _years_before(day: dt.date, years: int) -> dt.date:
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def _counts(name: str, df: DataFrame, expired) -> DataFrame:
    g = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(expired).alias("rows_removed"))
    return g.select(
        F.lit(name).alias("table_name"),
        "rows_before",
        "rows_removed",
        (F.col("rows_before") - F.col("rows_removed")).alias("rows_kept"),
    )


def retention_cutoffs(as_of) -> dict:
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return {
        "raw": as_of - dt.timedelta(days=90),
        "dead_letters": as_of - dt.timedelta(days=30),
        "metrics": _years_before(as_of, 2),
    }


METRICS_BY_TIME_RANGE_SQL = "SELECT * FROM metric_history"

METRICS_BY_ENDPOINT_SQL = "SELECT * FROM metric_history WHERE endpoint = '/api/v2/checkout'"

METRICS_BY_STATUS_SQL = "SELECT * FROM metric_history WHERE status_category = '5xx'"

METRICS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start, endpoint, status_category) AS INTEGER) AS position,
    window_start, endpoint, status_category, request_count, error_rate, avg_response_ms, p95_response_ms
FROM metric_history ORDER BY window_start, endpoint, status_category LIMIT 10
"""

BUSIEST_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, ip, log_date) AS INTEGER) AS position,
    ip, request_count, unique_endpoints, log_date
FROM top_ip_history ORDER BY request_count DESC, ip, log_date LIMIT 5
"""

STORED_REJECTION_BREAKDOWN_SQL = """
SELECT rejection_reason, count(*) AS stored_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, rejection_reason) AS INTEGER) AS rank
FROM dead_letter_history GROUP BY rejection_reason
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'metric_history' AS table_name, count(*) AS row_count FROM metric_history
UNION ALL SELECT 'dead_letter_history', count(*) FROM dead_letter_history
UNION ALL SELECT 'top_ip_history', count(*) FROM top_ip_history
"""

RETENTION_PURGE_SQL = """
SELECT 'access_lines' AS table_name, count(*) AS rows_before,
    count(*) FILTER (WHERE make_date(year, month, day) < DATE '2025-10-15' - INTERVAL 90 DAY) AS rows_removed,
    count(*) FILTER (WHERE NOT (make_date(year, month, day) < DATE '2025-10-15' - INTERVAL 90 DAY)) AS rows_kept
FROM access_lines
UNION ALL
SELECT 'dead_letter_history', count(*),
    count(*) FILTER (WHERE CAST(log_date AS DATE) < DATE '2025-10-15' - INTERVAL 30 DAY),
    count(*) FILTER (WHERE NOT (CAST(log_date AS DATE) < DATE '2025-10-15' - INTERVAL 30 DAY))
FROM dead_letter_history
UNION ALL
SELECT 'metric_history', count(*),
    count(*) FILTER (WHERE CAST(window_start AS DATE) < DATE '2023-10-15'),
    count(*) FILTER (WHERE NOT (CAST(window_start AS DATE) < DATE '2023-10-15'))
FROM metric_history
"""

# Reference statements that compare with metrics recomputed from the lines.

LATE_OVERWRITE_AUDIT_SQL = "WITH hm AS (" + HOURLY_METRICS_SQL + """)
SELECT window_start, endpoint, status_category, CAST(count(DISTINCT log_date) AS INTEGER) AS log_dates,
    min(log_date) AS first_log_date, max(log_date) AS last_log_date,
    arg_min(request_count, log_date) AS first_request_count, arg_max(request_count, log_date) AS last_request_count
FROM hm GROUP BY ALL HAVING count(DISTINCT log_date) >= 2
"""

METRICS_RECONCILIATION_SQL = "WITH hm AS (" + HOURLY_METRICS_SQL + """), d AS (
    SELECT DISTINCT log_date FROM metric_history
    WHERE log_date IN (SELECT printf('%04d-%02d-%02d', year, month, day) FROM access_lines)
), s AS (SELECT * FROM metric_history WHERE log_date IN (SELECT log_date FROM d)),
r AS (SELECT * FROM hm WHERE log_date IN (SELECT log_date FROM d))
SELECT coalesce(s.log_date, r.log_date) AS log_date, coalesce(s.window_start, r.window_start) AS window_start,
    coalesce(s.endpoint, r.endpoint) AS endpoint, coalesce(s.status_category, r.status_category) AS status_category,
    CASE WHEN r.request_count IS NULL THEN 'only_stored' WHEN s.request_count IS NULL THEN 'only_recomputed'
         WHEN s.request_count = r.request_count AND s.total_bytes = r.total_bytes
              AND s.error_rate = CAST(r.error_rate AS DECIMAL(18,2)) AND s.avg_response_ms = CAST(r.avg_response_ms AS DECIMAL(18,2))
              AND s.p95_response_ms = CAST(r.p95_response_ms AS DECIMAL(18,2)) THEN 'match'
         ELSE 'differs' END AS status,
    s.request_count AS stored_count, r.request_count AS recomputed_count
FROM s FULL OUTER JOIN r ON s.log_date = r.log_date AND s.window_start = r.window_start
    AND s.endpoint = r.endpoint AND s.status_category = r.status_category
"""
