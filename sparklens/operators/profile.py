"""Profiling operators: first-look statistics over raw tables.

Each profile of one table is a single aggregation pass (partial aggregates
per task, one small merge), unpivoted into long form so profiles of many
tables can be unioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import is_blank
from .common import col, equal_rows_together


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, row count, column count and column names in schema order."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Shapes of every table, one row each."""
    return _union([table_shape(n, df) for n, df in tables.items()])


def duplicate_count(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows beyond the first of each set of identical rows, and of each ``key`` value.

    Nulls compare equal.  ``duplicate_keys`` is null when no key is given.
    """
    found = distinct_rows(df, "__rows").select(F.lit(None).alias("__key") if key is None else F.col(key).alias("__key"), "__rows")
    found = found.groupBy("__key").agg(F.sum("__rows").alias("__rows"), F.sum(F.col("__rows") - 1).alias("__repeats"))
    repeated_keys = F.lit(None) if key is None else F.coalesce(F.sum(F.col("__rows") - 1), F.lit(0))
    return found.agg(
        F.coalesce(F.sum("__repeats"), F.lit(0)).cast("long").alias("duplicate_rows"),
        repeated_keys.cast("long").alias("duplicate_keys"),
    )


def distinct_rows(df: DataFrame, count: str) -> DataFrame:
    """Every different row of ``df`` once (nulls equal), and in ``count`` how often it occurs."""
    return equal_rows_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count))


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: row count, true nulls, and blank strings (empty or only white space)."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
        blank = F.count_if(F.col(c).isNotNull() & is_blank(c)) if c in string_cols else F.lit(0).cast("long")
        aggs.append(blank.alias(f"__b{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"), F.col(f"__b{i}").alias("blank_count"))
        for i, c in enumerate(df.columns)
    ]
    return one.select(
        F.lit(name).alias("table_name"), F.col("__rows").alias("rows"), F.inline(F.array(*rows))
    ).select("table_name", "column_name", "rows", "null_count", "blank_count")


def range_profile(name: str, df: DataFrame, column: str, out_of_range) -> DataFrame:
    """Min and max of the non-null values and the count where ``out_of_range`` holds (nulls never count)."""
    c = F.col(column)
    return df.agg(
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
        F.count_if(c.isNotNull() & F.coalesce(out_of_range, F.lit(False))).alias("out_of_range"),
    ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "min_value", "max_value", "out_of_range")


def distinct_values(name: str, df: DataFrame, column: str) -> DataFrame:
    """Every exact spelling of ``column`` (null included) with its row count."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
    )


def cleaning_audit(one_row: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn a one-row DataFrame of counts into (rule_order, rule, rows_hit) rows.

    ``rules`` pairs each rule name with the column of ``one_row`` holding its count.
    """
    structs = [
        F.struct(F.lit(i + 1).cast("int").alias("rule_order"), F.lit(r).alias("rule"), col(c).cast("long").alias("rows_hit"))
        for i, (r, c) in enumerate(rules)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


union_all = _union


def column_totals(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its place, rows, missing values, and a total that shows whether the values are whole.

    The total is the sum of numbers, the characters of texts and the number of
    true values; dates and timestamps have none.  Null and empty text are missing.
    """
    aggs, rows = [F.count(F.lit(1)).alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        c, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        missing = c.isNull() | (c == "") if kind == "string" else c.isNull()
        value = F.length(c) if kind == "string" else c.cast("int") if kind == "boolean" else c
        total = F.lit(None) if kind in ("date", "timestamp", "timestamp_ntz") else F.coalesce(F.sum(value), F.lit(0))
        aggs += [F.count_if(missing).alias(f"__m{i}"), total.cast("double").alias(f"__t{i}")]
        rows.append(F.struct(F.lit(i + 1).alias("column_order"), F.lit(field.name).alias("column_name"), F.col("rows"), F.col(f"__m{i}").alias("missing"), F.col(f"__t{i}").alias("total")))
    return df.agg(*aggs).select(F.lit(name).alias("mart"), F.inline(F.array(*rows)))
