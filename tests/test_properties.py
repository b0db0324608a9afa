"""Properties over generated lines: every line has one outcome, counts add up, P95 is bounded."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lines import line, lines_frame
from logbeam.operators import classify as C
from logbeam.operators import metrics as M

valid_line = st.builds(
    lambda ip, minute, ep, status, ms: line(
        ip=f"10.0.0.{ip}", time=f"15/Jan/2024:{minute // 60:02d}:{minute % 60:02d}:00 +0000",
        target=f"/e{ep}", status=str(status), seconds=f"{ms / 1000:.3f}",
    ),
    st.integers(0, 5), st.integers(0, 1439), st.integers(0, 3), st.sampled_from([200, 201, 304, 404, 500, 999]),
    st.integers(0, 5000),
)
any_line = st.one_of(valid_line, st.text(max_size=30), st.just(""), st.just("  \t"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(any_line, min_size=1, max_size=60))
def test_counts_add_up(spark, values):
    classified = C.classify_lines(lines_frame(spark, values)).cache()
    total = classified.count()
    valid = classified.filter("reason IS NULL").count()
    rejected = classified.filter("reason IS NOT NULL").count()
    assert total == len(values) == valid + rejected
    metrics = M.hourly_metrics(classified)
    assert (metrics.agg(F.sum("request_count")).collect()[0][0] or 0) == valid
    ev = C.valid_events(classified)
    bounds = ev.groupBy("window_start", "endpoint", "status_category").agg(
        F.min("response_time_ms").alias("lo"), F.max("response_time_ms").alias("hi")
    )
    joined = metrics.join(bounds, ["window_start", "endpoint", "status_category"])
    assert joined.filter((F.col("p95_response_ms") < F.col("lo")) | (F.col("p95_response_ms") > F.col("hi"))).count() == 0
    rates = metrics.groupBy("window_start", "endpoint").agg(F.count_distinct("error_rate").alias("n"))
    assert rates.filter("n > 1").count() == 0
    classified.unpersist()


def _half_even(num: int, den: int) -> int:
    from fractions import Fraction

    q = Fraction(num, den)
    floor = q.numerator // q.denominator
    rest = q - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        return floor + 1
    return floor


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_half_even_division_is_exact(spark, pairs):
    from logbeam.functions.numeric import round_half_even_div

    ties = [(2 * k + 1, 2) for k in range(-3, 4)] + [(5 * d, 10) for d in range(-3, 4)]
    rows = pairs + ties
    df = spark.createDataFrame(rows, "num bigint, den bigint")
    got = [r[0] for r in df.select(round_half_even_div(F.col("num"), F.col("den"))).collect()]
    assert got == [_half_even(n, d) for n, d in rows]
