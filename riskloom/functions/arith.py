"""Scalar column expressions with the numeric semantics of the scoring data.

Spark's own division raises (ANSI) or returns NULL on a zero divisor, while
the ratio features need IEEE behaviour: ``x/0`` is a signed infinity and
``0/0`` is missing.  All helpers build native Catalyst expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def null_if_nan(c: Column) -> Column:
    """NaN becomes SQL NULL; everything else is unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def ieee_divide(n: Column, d: Column) -> Column:
    """IEEE-style division: x/0 is +-inf by the sign of x, 0/0 and NULL operands are NULL.

    A NaN quotient (``inf/inf``) is also NULL.  On a zero divisor the result
    is ``signum(n) * inf``, which is NaN (hence NULL) for ``0/0``; each operand
    appears twice, keeping the generated code small.
    """
    return null_if_nan(F.when(d == 0, F.signum(n) * F.lit(POS_INF)).otherwise(n / d))


def is_infinite(c: Column) -> Column:
    return c.isin(POS_INF, NEG_INF)


def replace_infinite(c: Column, value: float | None = 0.0) -> Column:
    """Both infinities become ``value``; NULL stays NULL.  ``value=None`` turns it off."""
    if value is None:
        return c
    return F.when(is_infinite(c), F.lit(float(value))).otherwise(c)


def round_half_even(c: Column, decimals: int = 6) -> Column:
    """Round to ``decimals`` places, half to even, in doubles: ``rint(x * 10^d) / 10^d``.

    This matches NumPy's ``np.round``; Spark's ``bround`` works in decimals
    and rounds 1.0000005 down.  NULL and infinities pass through.
    """
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def cutoff_decision(probability: Column, cutoff: float | Column) -> Column:
    """1 if the probability is strictly above the cutoff, else 0; NULL stays NULL."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(float(cutoff))
    return (probability > cut).cast("int")


def safe_ratio(n: Column, d: Column) -> Column:
    """``n / d`` or 0 when the denominator is 0 (metric convention)."""
    return F.when(d == 0, F.lit(0.0)).otherwise(n.cast("double") / d)
