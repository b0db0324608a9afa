"""Routes behind endpoints: paths whose ids are replaced by a placeholder.

Distinct endpoints form a prefix tree by their segments. It is folded level by
level: where more texts stand at one position than a route would have, they are
ids and become ``{}``. Only branches with that many endpoints are looked at
again, so the number of levels doesn't depend on the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.functions.numeric import percent_2dp, percentile_times_100, scaled_to_2dp
from logbeam.operators.classify import valid_events
from logbeam.operators.metrics import by_latency

PLACEHOLDER = "{}"


def endpoint_routes(endpoints: DataFrame, folder: str, most_texts: int = 50) -> DataFrame:
    """``endpoint`` and its ``route`` for a table of distinct endpoints.

    From the first segment on: if more than ``most_texts`` distinct texts stand
    at a position among endpoints with equally many segments and the same route
    so far, all become the placeholder there. Every level is stored in ``folder``.
    """
    spark = endpoints.sparkSession
    segments = F.split("endpoint", "/", -1)
    branch = ["size", "route"]
    level = 0
    open_ends = endpoints.select("endpoint", F.size(segments).alias("size"), F.array().cast("array<string>").alias("route"), segments.alias("rest"))
    while True:
        text = F.get("rest", F.lit(0))
        texts = open_ends.groupBy(*branch, text.alias("text")).agg(F.count("*").alias("n"))
        found = texts.groupBy(*branch).agg(F.count("*").alias("texts"), F.sum("n").alias("endpoints"))
        step = F.when(F.col("texts") > most_texts, F.lit(PLACEHOLDER)).otherwise(text)
        # A branch with few endpoints can't have many texts further down.
        settled = (F.col("endpoints") <= most_texts) | (F.size("rest") <= 1)
        here = open_ends.join(found, branch).withColumn("settled", settled)
        route = F.when(F.col("endpoints") <= most_texts, F.concat("route", "rest")).otherwise(F.concat("route", F.array(step)))
        here = here.select("endpoint", "size", route.alias("route"), F.slice("rest", 2, F.greatest(F.size("rest") - 1, F.lit(0))).alias("rest"), "settled")
        here.write.parquet(f"{folder}/level={level}")
        open_ends = spark.read.parquet(f"{folder}/level={level}").where("not settled").drop("settled")
        level += 1
        if open_ends.isEmpty():
            break
    done = spark.read.parquet(*(f"{folder}/level={n}" for n in range(level))).where("settled")
    return done.select("endpoint", F.array_join("route", "/").alias("route"))


def route_discovery(classified: DataFrame, folder: str, most_texts: int = 50) -> DataFrame:
    """Endpoints, requests, error rate and exact P95 latency of every route, over all dates."""
    by_latency(valid_events(classified), "endpoint").drop("bytes").write.parquet(f"{folder}/requests")
    requests = classified.sparkSession.read.parquet(f"{folder}/requests")
    routes = endpoint_routes(requests.select("endpoint").distinct(), f"{folder}/routes", most_texts)
    sizes = routes.groupBy("route").agg(F.count("*").alias("endpoints"))
    merged = requests.join(routes, "endpoint").groupBy("route", "latency_c").agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
    totals = merged.groupBy("route").agg(
        F.sum("n").alias("request_count"),
        F.sum("errors").alias("errors"),
        percentile_times_100(F.col("latency_c"), 0.95, F.col("n")).alias("p95"),
    )
    return totals.join(sizes, "route").select(
        *("route", "endpoints", "request_count"),
        percent_2dp(F.col("errors"), F.col("request_count")).alias("error_rate"),
        scaled_to_2dp(F.col("p95")).alias("p95_response_ms"),
    )
