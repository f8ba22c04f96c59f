"""Deterministic decimal rounding on doubles.

Spark's ``round`` rounds the shortest decimal form of a double, other engines
scale the binary value; the two disagree on values such as 2.675.  Every job
here rounds with the same explicit arithmetic instead, so results do not depend
on the engine: ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d`` (half away from
zero), and a half-to-even variant for lot counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties away from zero."""
    x = _col(c)
    scale = float(10 ** digits)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def round_cents(c) -> Column:
    """Round a price to whole cents and return the cents as a BIGINT."""
    x = _col(c)
    return (F.signum(x) * F.floor(F.abs(x) * F.lit(100.0) + F.lit(0.5))).cast("bigint")


def to_cents(c) -> Column:
    """Exact cents of a value that is already rounded to 2 decimals."""
    return F.round(_col(c) * F.lit(100.0)).cast("bigint")


def round_half_even_int(c) -> Column:
    """Round a double to the nearest integer, ties to even (banker's rounding)."""
    return F.bround(_col(c), 0).cast("bigint")
