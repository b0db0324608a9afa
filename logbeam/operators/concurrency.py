"""How many requests a server worked on at the same time.

Every request raises the number in progress when it starts and lowers it when
it ends. Requests start at whole seconds, and the number can only peak when one
starts or an hour begins, so ends count from the next whole second on: every
server has at most one change a second, however busy it is. Running totals are
taken within single minutes first, so the busiest server's requests never meet
in one task; only its minutes do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeam.operators.classify import valid_events

_MINUTE = 60
_HOUR = 60 * _MINUTE


def _changes(classified: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per server and second: the change of the number in progress, and requests started.

    Every hour in which a request starts has a row at its first second, as the
    requests in progress at that time count for it too.
    """
    start = F.unix_seconds("ts")
    # Latencies are hundredths of a millisecond.
    end = start + F.expr("(latency_c + 99999) div 100000")
    counted = valid_events(classified).groupBy("delivery_id", start.alias("start"), end.alias("end")).agg(F.count("*").alias("n"))
    n, none = F.col("n"), F.lit(0).cast("long")
    steps = [(F.col("start"), n, n), (F.col("end"), -n, none), (F.col("start") - F.pmod("start", F.lit(_HOUR)), none, none)]
    step = F.array(*(F.struct(at.alias("at"), change.alias("change"), started.alias("started")) for at, change, started in steps))
    servers = deliveries.groupBy("delivery_id").agg(F.min("server").alias("server"))
    return counted.join(servers, "delivery_id", "left").select("server", F.inline(step)).groupBy("server", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started")
    )


def peak_concurrency(classified: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per server and UTC hour in which a request starts: the most requests in progress at one instant.

    A request counts from its timestamp until its response time has passed, in
    later hours too; one of 0 ms never does. ``peak_at`` is the first instant
    with the peak. Lines of files without a delivery row share a null server.
    """
    minute = F.floor(F.col("at") / F.lit(_MINUTE)).alias("minute")
    so_far = Window.partitionBy("server", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = _changes(classified, deliveries).select("server", minute, "at", "change", "started")
    minutes = within.withColumn("level", F.sum("change").over(so_far)).groupBy("server", "minute").agg(
        F.sum("change").alias("change"),
        F.sum("started").alias("started"),
        F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("top"),
    )
    earlier = Window.partitionBy("server").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peak = F.struct((carried + F.col("top.level")).alias("level"), F.col("top.before").alias("before"))
    hours = minutes.select("server", F.floor(F.col("minute") / 60).alias("hour"), "started", peak.alias("peak")).groupBy("server", "hour").agg(
        F.sum("started").alias("request_count"), F.max("peak").alias("peak")
    )
    return hours.where("request_count > 0").select(
        "server",
        F.timestamp_seconds(F.col("hour") * _HOUR).alias("hour_start"),
        "request_count",
        F.col("peak.level").alias("peak_requests"),
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_at"),
    )
