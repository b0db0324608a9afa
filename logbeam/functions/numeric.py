"""Exact arithmetic helpers on Spark columns.

Latencies are carried as whole hundredths of a millisecond (a ``bigint``), so
sums are exact and every rounding rule can be applied with integer arithmetic
instead of floating point.  All rounding is half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to a whole number, exactly.

    ``num`` and ``den`` are ``bigint`` columns and ``den`` is positive.  The
    result is null when ``den`` is null or zero.
    """
    den = F.when(den > 0, den.cast("long"))
    rem = F.pmod(num.cast("long"), den)
    return _nearest(F.call_function("div", num.cast("long") - rem, den), rem, den)


def _nearest(quo: Column, rem: Column, den: Column) -> Column:
    """``quo``, or one more if the remainder is above half of ``den``, or just half and ``quo`` odd."""
    twice = rem * 2
    return quo + F.when((twice > den) | ((twice == den) & (F.pmod(quo, F.lit(2)) == 1)), 1).otherwise(0)


def _round_half_even_div_decimal(num: Column, den: Column) -> Column:
    """The same for a ``decimal(38,0)`` numerator, which takes many times longer."""
    den = F.when(den > 0, den.cast("long"))
    rem = F.pmod(num, den.cast("decimal(38,0)")).cast("long")
    # (num - rem) is an exact multiple of den; decimal division keeps it exact.
    return _nearest(((num - rem).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long"), rem, den)


def sum_hundredths(latency: Column, times: Column | None = None) -> Column:
    """Sum of latencies, each counted ``times``; a decimal, so that no number of long ones overflows it."""
    latency = latency.cast("decimal(20,0)")
    return F.sum(latency if times is None else latency * times.cast("decimal(18,0)")).cast("decimal(38,0)")


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half to even at two decimals (double)."""
    return round_half_even_div(part.cast("long") * 10000, whole) / 100.0


def mean_hundredths_2dp(total_hundredths: Column, n: Column) -> Column:
    """Mean of values held in hundredths, rounded half to even at two decimals."""
    total = total_hundredths.try_cast("long")
    exact = F.when(total.isNotNull(), round_half_even_div(total, n)).otherwise(_round_half_even_div_decimal(total_hundredths, n))
    return exact / 100.0


def percentile_times_100(values_hundredths: Column, q: float, frequency: Column) -> Column:
    """Exact linear-interpolation percentile of hundredths, times 100, as a long.

    Each value counts ``frequency`` times.

    Spark's ``percentile`` interpolates at rank ``q * (n - 1)`` between two
    order statistics.  For integer inputs and a percentage with two decimals
    the exact result is a multiple of 1/100, so rounding the scaled double
    recovers it without float noise.
    """
    return F.rint(F.percentile(values_hundredths, F.lit(q), frequency) * 100).cast("long")


def scaled_to_2dp(times_100: Column) -> Column:
    """A hundredths value given times 100, rounded half to even at two decimals (ms)."""
    return round_half_even_div(times_100, F.lit(100)) / 100.0


def scaled_to_double(times_100: Column) -> Column:
    """A hundredths value given times 100 as an unrounded millisecond double."""
    return times_100 / 10000.0


def hundredths_to_ms(c: Column) -> Column:
    """Hundredths of a millisecond to a millisecond double."""
    return c / 100.0
