"""Null- and zero-safe numeric Column helpers.

All helpers build plain Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` that never raises under ANSI mode.

    A zero divisor gives +infinity or -infinity by the numerator's sign, and
    NULL for 0/0. Any NULL operand gives NULL.
    """
    return (
        F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
        .when(denominator != 0, numerator / denominator)
        .when(numerator > 0, F.lit(POS_INF))
        .when(numerator < 0, F.lit(NEG_INF))
    )


def rising_ramp(x: Column, low: float, high: float) -> Column:
    """``(x - low) / (high - low)`` clipped to 0..1; NULL stays NULL, infinities clip."""
    frac = (x - F.lit(low)) / F.lit(high - low)
    return F.when(x.isNotNull(), F.least(F.greatest(frac, F.lit(0.0)), F.lit(1.0)))


def falling_ramp(x: Column, low: float, high: float) -> Column:
    """One minus the rising fraction, clipped to 0..1; NULL stays NULL."""
    frac = F.lit(1.0) - (x - F.lit(low)) / F.lit(high - low)
    return F.when(x.isNotNull(), F.least(F.greatest(frac, F.lit(0.0)), F.lit(1.0)))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals as ``rint(x * 10^d) / 10^d``.

    This is the binary-double rounding that numeric array libraries use; it is
    what people usually mean by rounding a float column.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def money_round(exact_sum: Column, digits: int = 2) -> Column:
    """Round an exact decimal sum half to even, then return it as a double."""
    return F.bround(exact_sum, digits).cast("double")
