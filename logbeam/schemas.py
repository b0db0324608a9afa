"""Declared schemas of the input and stored tables.

Stored tables use wide types: counts and bytes are ``bigint``; rates and
latencies are decimals with two places; times are ``timestamp_ntz`` holding
UTC wall time.  Audit times (``loaded_at``, ``rejected_at``) may be null;
every other stored column is required.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE_TYPES = {
    "binary": BinaryType,
    "string": StringType,
    "int": IntegerType,
    "bigint": LongType,
    "double": DoubleType,
    "boolean": BooleanType,
    "date": DateType,
    "timestamp": TimestampType,
    "timestamp_ntz": TimestampNTZType,
}


def ddl_schema(ddl: str) -> StructType:
    """A flat schema from ``name type, ...`` text, without needing a running session.

    Types: string, int, bigint, double, boolean, date, timestamp,
    timestamp_ntz and decimal(p,s).
    """
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_text = part.strip().split(None, 1)
        type_text = type_text.strip().lower()
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_text)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[type_text]()
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


ACCESS_LINES = ddl_schema("value string, year int, month int, day int, delivery_id bigint")

LOG_DELIVERIES = ddl_schema(
    "delivery_id bigint, object_key string, server string, year int, month int, day int, "
    "content_hash string, delivered_at timestamp"
)

HOURLY_METRICS_TABLE = ddl_schema(
    "window_start timestamp_ntz, endpoint string, status_category string, request_count bigint, "
    "error_rate decimal(5,2), avg_response_ms decimal(18,2), p95_response_ms decimal(18,2), "
    "total_bytes bigint, log_date string, loaded_at timestamp_ntz"
)
HOURLY_METRICS_KEY = ("window_start", "endpoint", "status_category")
HOURLY_METRICS_MEASURES = ("request_count", "error_rate", "avg_response_ms", "p95_response_ms", "total_bytes")

DEAD_LETTER_TABLE = ddl_schema(
    "raw_line string, rejection_reason string, log_date string, rejected_at timestamp_ntz"
)
DEAD_LETTER_KEY = ("raw_line", "log_date")

TOP_IPS_TABLE = ddl_schema(
    "ip string, request_count bigint, unique_endpoints bigint, avg_response_ms decimal(18,2), "
    "log_date string, loaded_at timestamp_ntz"
)
TOP_IPS_KEY = ("ip", "log_date")

# Columns that may be null in each stored table.
NULLABLE_AUDIT = {"loaded_at", "rejected_at"}

STORED_TABLES = {
    "metric_history": (HOURLY_METRICS_TABLE, HOURLY_METRICS_KEY),
    "dead_letter_history": (DEAD_LETTER_TABLE, DEAD_LETTER_KEY),
    "top_ip_history": (TOP_IPS_TABLE, TOP_IPS_KEY),
}
