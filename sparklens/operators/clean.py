"""Cleaning operators: de-duplication, range rules, sentinels, imputation.

Each returns a new DataFrame; none changes the input.  Range rules keep
nulls unless they say otherwise, because a missing value is not an
impossible one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text
from .common import as_list, col, equal_rows_together, join_group_values
from .order import exact_median


def dedupe_rows(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that repeat another row in every column (nulls equal).

    Rows that are equal in ``by`` stay in one task, see ``equal_rows_together``.
    """
    return equal_rows_together(df, by).dropDuplicates()


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key.  For tables whose repeated keys are copies, any row is the row."""
    return df.dropDuplicates(list(keys))


def in_range(c, lo=None, hi=None):
    """Column: the value lies in [lo, hi] (either bound may be open)."""
    c = col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def drop_out_of_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Drop rows whose value is outside [lo, hi]; rows with a null value are kept."""
    c = F.col(column)
    return df.where(c.isNull() | in_range(c, lo, hi))


def null_out_of_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Replace values outside [lo, hi] with null."""
    c = F.col(column)
    return df.withColumn(column, F.when(in_range(c, lo, hi), c))


def sentinel_to_null(df: DataFrame, columns: Sequence[str], value=0.0) -> DataFrame:
    """Values equal to the placeholder ``value`` become null in ``columns``."""
    return df.withColumns({c: F.when(F.col(c) != F.lit(value), F.col(c)) for c in columns})


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def impute_group_median(df: DataFrame, column: str, by: Sequence[str], out: str | None = None) -> DataFrame:
    """Fill nulls of ``column`` with the exact median of its group's non-null values.

    A group with no value keeps its nulls.  The medians (one row per group)
    are joined back to groups spread over many tasks; null keys match each other.
    """
    by = as_list(by)
    out = out or column
    med = exact_median(df, column, by, out="__median")
    joined = join_group_values(df, med, by, "left")
    return joined.withColumn(out, F.coalesce(F.col(column), F.col("__median"))).drop("__median")


def impute_median(df: DataFrame, column: str, out: str) -> DataFrame:
    """New column ``out``: ``column``, or the global exact median where it is null."""
    med = exact_median(df, column, (), out="__median")
    # The global median is at most one row (none when there is no value), so
    # it is broadcast and attached with an outer join that keeps every row.
    joined = df.join(F.broadcast(med.select("__median")), F.lit(True), "left")
    return joined.withColumn(out, F.coalesce(F.col(column), F.col("__median"))).drop("__median")


def flag_missing(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Boolean ``flag``: the value is null or empty after stripping white space."""
    c = F.col(column)
    return df.withColumn(flag, F.coalesce(strip_text(c) == F.lit(""), F.lit(True)))
