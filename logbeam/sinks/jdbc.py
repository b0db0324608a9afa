"""Publishing the result tables to a relational database for dashboards.

Each table is written in parallel by the executors into a staging table
(``DataFrame.write.jdbc``), then one set-based statement applies the same
rule as the Parquet store, inside one transaction per table:

* ``hourly_metrics``: MERGE on (window_start, endpoint, status_category),
  replacing the five measures and ``loaded_at`` and keeping ``log_date``;
* ``rejected_logs``: INSERT of rows whose (raw_line, log_date) is absent;
* ``top_ips``: DELETE of the loaded dates, then INSERT.

The statements are standard SQL (MERGE as in SQL:2003, supported by
PostgreSQL 15+).  The JDBC driver must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METRIC_COLUMNS = (
    "window_start", "endpoint", "status_category", "request_count", "error_rate",
    "avg_response_ms", "p95_response_ms", "total_bytes", "log_date", "loaded_at",
)
DEAD_LETTER_COLUMNS = ("raw_line", "rejection_reason", "log_date", "rejected_at")
TOP_IP_COLUMNS = ("ip", "request_count", "unique_endpoints", "avg_response_ms", "log_date", "loaded_at")


def upsert_metrics_sql(target: str, staging: str) -> str:
    key = ("window_start", "endpoint", "status_category")
    replaced = ("request_count", "error_rate", "avg_response_ms", "p95_response_ms", "total_bytes", "loaded_at")
    on = " AND ".join(f"t.{c} = s.{c}" for c in key)
    sets = ", ".join(f"{c} = s.{c}" for c in replaced)
    cols = ", ".join(METRIC_COLUMNS)
    vals = ", ".join(f"s.{c}" for c in METRIC_COLUMNS)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def insert_new_dead_letters_sql(target: str, staging: str) -> str:
    cols = ", ".join(DEAD_LETTER_COLUMNS)
    vals = ", ".join(f"s.{c}" for c in DEAD_LETTER_COLUMNS)
    return (
        f"INSERT INTO {target} ({cols}) SELECT {vals} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.raw_line = s.raw_line AND t.log_date = s.log_date)"
    )


def replace_top_ips_sql(target: str, staging: str) -> list:
    cols = ", ".join(TOP_IP_COLUMNS)
    return [
        f"DELETE FROM {target} WHERE log_date IN (SELECT DISTINCT log_date FROM {staging})",
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}",
    ]


class JdbcPublisher:
    """Applies the three load rules to tables of a database reachable by JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None, batch_size: int = 10000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size

    def _stage(self, df: DataFrame, staging: str, columns) -> None:
        (df.select(*columns).write.mode("overwrite").option("batchsize", self.batch_size)
         .option("truncate", "true").jdbc(self.url, staging, properties=self.properties))

    def _execute(self, statements) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def publish_metrics(self, metrics: DataFrame, target: str = "hourly_metrics") -> None:
        staging = f"{target}_staging"
        self._stage(metrics, staging, METRIC_COLUMNS)
        self._execute([upsert_metrics_sql(target, staging)])

    def publish_dead_letters(self, dead_letters: DataFrame, target: str = "rejected_logs") -> None:
        staging = f"{target}_staging"
        self._stage(dead_letters, staging, DEAD_LETTER_COLUMNS)
        self._execute([insert_new_dead_letters_sql(target, staging)])

    def publish_top_ips(self, top_ips: DataFrame, target: str = "top_ips") -> None:
        staging = f"{target}_staging"
        self._stage(top_ips, staging, TOP_IP_COLUMNS)
        self._execute(replace_top_ips_sql(target, staging))
