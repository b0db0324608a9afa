"""Named input tables under one folder, each stored as ``<root>/<name>.parquet``.

``LogTables`` gives the access-log tables with their declared schemas so that
reads never depend on inference (``log_date`` directories, for instance,
would otherwise be inferred as dates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbeam import schemas


class LogTables:
    """The raw-line, delivery and stored result tables found under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def access_lines(self) -> DataFrame:
        return self.read("access_lines", schemas.ACCESS_LINES)

    def log_deliveries(self) -> DataFrame:
        return self.read("log_deliveries", schemas.LOG_DELIVERIES)

    def metric_history(self) -> DataFrame:
        return self.read("metric_history", schemas.HOURLY_METRICS_TABLE)

    def dead_letter_history(self) -> DataFrame:
        return self.read("dead_letter_history", schemas.DEAD_LETTER_TABLE)

    def top_ip_history(self) -> DataFrame:
        return self.read("top_ip_history", schemas.TOP_IPS_TABLE)
