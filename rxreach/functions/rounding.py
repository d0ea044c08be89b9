"""Rounding rules.

Two rules are in use and they differ on halves:

* ``round_half_even`` scales, rounds to the nearest integer with ties to
  even, and unscales, in double arithmetic. This is how the scoring columns
  (brand share, weighted score, slope, recovery rate) are defined.
* ``round_half_up`` rounds half away from zero, as the SQL reports do.
  ``ratio_round_half_up`` does the same for an exact ratio of two integers
  without going through a double, so a true half is never misjudged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(col: Column | str, digits: int) -> Column:
    """``rint(x * 10^d) / 10^d`` in doubles; NULL and NaN pass through."""
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def round_half_up(col: Column | str, digits: int) -> Column:
    """Half away from zero on the value's decimal form, as a double."""
    return F.round(_col(col), digits).cast("double")


def ratio_round_half_up(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits``, for num >= 0, den > 0.

    Integer arithmetic in decimal(38, 0): floor((2 * num * 10^d + den) / (2 * den)),
    with the floor taken by subtracting the remainder, so the division is exact.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = n * F.lit(2 * 10**digits).cast("decimal(38,0)") + d
    b = d * F.lit(2).cast("decimal(38,0)")
    whole = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    return whole.cast("double") / F.lit(float(10**digits))
