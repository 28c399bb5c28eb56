"""Numeric helpers on Columns: rounding rules, safe ratios, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col, digits: int = 0) -> Column:
    """Round the scaled binary value half-to-even, as NumPy and pandas do.

    ``1.015`` is stored just below 1.015, so this gives 1.01.  ``bround`` and
    ``round`` work on the decimal form and can differ in the last place.
    """
    scale = float(10**digits)
    return F.rint(_c(col).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(col, digits: int = 0) -> Column:
    """Round halves away from zero, as SQL ``ROUND`` does."""
    return F.round(_c(col), digits)


def safe_ratio(num, den, default=None) -> Column:
    """``num / den``; null (or ``default``) when the denominator is zero or null."""
    r = F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default))


def case_label(rules: Sequence[tuple[Column, str]], default=None) -> Column:
    """The label of the first condition that holds, else ``default``."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))
