"""Operators that need a total order over many rows.

A window with no partition key runs in a single task, which does not scale.
``running_totals`` instead splits the order key into value ranges taken from
approximate quantiles (fixed boundaries, not partition ids), computes each
range's totals, turns those into offsets with a window over at most
``buckets`` rows per group, and finishes each range with an ordinary
partitioned window.  Exact medians, exact ROC AUC, the top-share of a total
and per-class ranks are built on it; each first collapses its input to one
row per distinct value, so heavy ties cannot overload a range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import as_list, col, join_group_values, join_null_safe

LEAST_BUCKETS = 256


def running_totals(
    df: DataFrame,
    key,
    sums: Mapping[str, Column | str],
    by: Sequence[str] = (),
    tiebreak: Sequence = (),
    buckets: int | None = None,
) -> DataFrame:
    """Inclusive running sums (ROWS frame) of ``sums`` in ascending ``key`` order within ``by``.

    ``key`` must be numeric or a date/timestamp and non-null; ``tiebreak``
    columns complete the order when keys repeat.  Adds one column per entry of
    ``sums``, named by its key.  ``buckets`` is the number of value ranges of a
    group, by default at least Spark's number of shuffle partitions; results do
    not depend on it.
    """
    by = as_list(by)
    buckets = buckets or max(LEAST_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    d = df.withColumn("__key", col(key))
    for name, expr in sums.items():
        d = d.withColumn(f"__v_{name}", col(expr))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = d.groupBy(*by).agg(F.percentile_approx("__key", fractions, 10000).alias("__bounds"))
    if by:
        d = join_group_values(d, bounds, by)
    else:
        # A global aggregate: one row of ``buckets - 1`` boundaries.
        d = d.crossJoin(F.broadcast(bounds))
    d = d.withColumn("__bucket", F.size(F.filter("__bounds", lambda b: b < F.col("__key")))).drop("__bounds")

    names = list(sums)
    totals = d.groupBy(*by, "__bucket").agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in names])
    before = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "__bucket", *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in names]
    )
    if by:
        d = join_null_safe(d, offsets, by + ["__bucket"])
    else:
        # At most ``buckets`` rows.
        d = d.join(F.broadcast(offsets), "__bucket")
    within = (
        Window.partitionBy(*by, "__bucket")
        .orderBy("__key", *[col(t) for t in as_list(tiebreak)])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for n in names:
        d = d.withColumn(n, F.sum(f"__v_{n}").over(within) + F.col(f"__o_{n}"))
    return d.drop("__key", "__bucket", *[f"__v_{n}" for n in names], *[f"__o_{n}" for n in names])


def value_counts_ranked(df: DataFrame, value, by: Sequence[str] = (), weight=None) -> DataFrame:
    """One row per (group, distinct non-null value) with ``__n`` rows and ``__cum`` rows up to and including it."""
    by = as_list(by)
    v = col(value)
    w = F.lit(1) if weight is None else col(weight)
    counts = df.where(v.isNotNull()).groupBy(*by, v.alias("__value")).agg(F.sum(w).alias("__n"))
    return running_totals(counts, "__value", {"__cum": "__n"}, by=by)


def exact_median(df: DataFrame, value, by: Sequence[str] = (), out: str = "median", accuracy: int = 100_000) -> DataFrame:
    """Exact median of the non-null ``value`` per group (mean of the two middle values for an even count).

    Groups with no value have no row.  The middle is found by selection, not by
    ranking all rows: approximate quantiles give a narrow range around it, one
    pass counts the values below the range and each value inside, and only the
    latter (about ``10 / accuracy`` of a group's values) are put in order.
    """
    by = as_list(by)
    rows = df.select(*by, col(value).alias("__value")).where(F.col("__value").isNotNull())
    margin = 5 / accuracy
    near = rows.groupBy(*by).agg(F.percentile_approx("__value", [0.5 - margin, 0.5 + margin], accuracy).alias("__near"))
    rows = join_group_values(rows, near, by) if by else rows.crossJoin(F.broadcast(near))
    low, high = F.col("__near")[0], F.col("__near")[1]
    inside = F.when(F.col("__value").between(low, high), F.col("__value"))
    counts = rows.groupBy(*by, inside.alias("__inside")).agg(F.count(F.lit(1)).alias("__rows"), F.count_if(F.col("__value") <= high).alias("__n"))
    # The row for values outside has a null and comes first; its __n are the values below the range.
    group = Window.partitionBy(*by)
    upto = group.orderBy(F.col("__inside").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("__cum", F.sum("__n").over(upto)).withColumn("__total", F.sum("__rows").over(group))

    def at(place):
        return F.max(F.when((F.col("__cum") - F.col("__n") <= place) & (place < F.col("__cum")), F.col("__inside"))).cast("double")

    middle = (at(F.floor((F.col("__total") - 1) / 2)) + at(F.floor(F.col("__total") / 2))) / 2.0
    found = ranked.groupBy(*by).agg(middle.alias(out), F.count(F.lit(1)).alias("__groups")).where("__groups > 0")
    return found.select(*by, F.coalesce(out, F.raise_error(F.lit("the middle lies outside its range")).cast("double")).alias(out))


def roc_auc(df: DataFrame, label, score, by: Sequence[str] = (), out: str = "auc") -> DataFrame:
    """Exact area under the ROC curve per group; ties in score count one half.

    Equals the probability that a random positive (label 1) scores above a
    random negative (label 0), over all pairs, computed from per-score counts
    without forming pairs.  Also returns ``positives`` and ``negatives``; the
    AUC is null when either class is empty.
    """
    by = as_list(by)
    lab, sc = col(label), col(score)
    base = df.where(lab.isNotNull() & sc.isNotNull())
    counts = base.groupBy(*by, sc.cast("double").alias("__score")).agg(
        F.sum(F.when(lab == 1, 1).otherwise(0)).cast("long").alias("__pos"),
        F.sum(F.when(lab == 0, 1).otherwise(0)).cast("long").alias("__neg"),
    )
    ranked = running_totals(counts, "__score", {"__cum_neg": "__neg"}, by=by)
    contrib = F.col("__pos") * (F.col("__cum_neg") - F.col("__neg") + 0.5 * F.col("__neg"))
    agg = ranked.groupBy(*by).agg(
        F.sum(contrib).alias("__num"),
        F.sum("__pos").alias("positives"),
        F.sum("__neg").alias("negatives"),
    )
    return agg.select(
        *by,
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("__num") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias(out),
        "positives",
        "negatives",
    )


def top_share(df: DataFrame, value, fraction: float = 0.2) -> DataFrame:
    """Share of the total held by the largest ``floor(fraction * n)`` values.

    Returns one row: ``n``, ``k``, ``total`` and ``top_share_pct`` (100 when
    k is 0; null when the total is 0).  Only values are summed, so ties do
    not matter.
    """
    v = col(value)
    ranked = value_counts_ranked(df.select(v.alias("__x")), -F.col("__x"))
    ranked = ranked.withColumn("__x", -F.col("__value"))
    stats = df.agg(F.count(v).alias("n"), F.sum(v).alias("total"))
    stats = stats.withColumn("k", F.floor(F.col("n") * F.lit(fraction)).cast("long"))
    j = ranked.crossJoin(F.broadcast(stats))
    start = F.col("__cum") - F.col("__n")
    take = F.greatest(F.least(F.col("__cum"), F.col("k")) - start, F.lit(0))
    top = j.agg(F.sum(take * F.col("__x")).alias("__top"))
    res = stats.crossJoin(top)
    return res.select(
        "n",
        "k",
        F.col("total"),
        F.when(F.col("total") == 0, None)
        .when(F.col("k") == 0, F.lit(100.0))
        .otherwise(100.0 * F.coalesce(F.col("__top"), F.lit(0)).cast("double") / F.col("total"))
        .alias("top_share_pct"),
    )


def rank_within(df: DataFrame, key, by: Sequence[str] = (), tiebreak: Sequence = (), out: str = "rank") -> DataFrame:
    """1-based position of each row in ``key`` order within ``by`` (like ``row_number``), without a single-task window."""
    return running_totals(df, key, {out: F.lit(1).cast("long")}, by=by, tiebreak=tiebreak)
