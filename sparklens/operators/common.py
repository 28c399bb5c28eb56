"""Small DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_list(v) -> list:
    if v is None:
        return []
    if isinstance(v, (str, Column)):
        return [v]
    return list(v)


def equal_rows_together(df: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """``df`` dealt out so that equal rows lie in one task, for steps that group by all columns.

    Few rows are copies, so grouping them before the exchange too would hold
    nearly every row of an input split in memory and merge hardly any.
    Rows are dealt out by ``by``, by default all columns without fractions: those
    are rounded off before they are grouped, and would be dealt out again.
    """
    by = by or [f"`{c}`" for c, kind in df.dtypes if kind in ("string", "boolean", "date", "tinyint", "smallint", "int", "bigint") or kind.startswith(("timestamp", "decimal"))]
    return df.repartition(*by) if by else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys may be null).

    The right side's key columns are dropped from the result.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def join_group_values(rows: DataFrame, values: DataFrame, by: Sequence[str], how: str = "inner", salts: int | None = None) -> DataFrame:
    """Attach one row of ``values`` per group to the ``rows`` of that group, where null matches null.

    A few groups may hold all rows, so every group is spread over ``salts``
    parts (by default Spark's number of shuffle partitions) by a hash of its
    rows, and its values are copied to each part.
    """
    salts = salts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c, kind in rows.dtypes if not kind.startswith("map")]), F.lit(salts))
    copies = values.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return join_null_safe(rows.withColumn("__salt", spread), copies, [*by, "__salt"], how).drop("__salt")
