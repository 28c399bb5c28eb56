"""Relational operators: roll-ups, lookups, top-k, histograms, owners.

Aggregation always happens before a join (``entity_rollup``), so a fact
table never fans out against a dimension, and top-k uses ``orderBy().limit``
which Spark plans as a distributed partial top-k.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import as_list, col, join_null_safe


def entity_rollup(
    entities: DataFrame, key: str, facts: Sequence[tuple[DataFrame, str, Mapping[str, Column]]], fill=0
) -> DataFrame:
    """Aggregate each fact per entity and attach the results to every entity, filling ``fill``.

    ``facts`` holds (fact DataFrame, its key column, {output: aggregate}).
    Facts whose key is absent from ``entities`` do not appear.
    """
    out = entities
    for fact, fkey, aggs in facts:
        rolled = fact.groupBy(F.col(fkey).alias(key)).agg(*[a.alias(n) for n, a in aggs.items()])
        out = out.join(rolled, key, "left")
        if fill is not None:
            out = out.fillna({n: fill for n in aggs})
    return out


def flag_membership(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """0/1 column ``flag``: the row's key occurs in ``other``."""
    present = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__hit", F.lit(1))
    return df.join(present, key, "left").withColumn(flag, F.coalesce("__hit", F.lit(0)).cast("int")).drop("__hit")


def primary_owner(df: DataFrame, entity: str, owner: str, count_out: str = "n") -> DataFrame:
    """Most frequent ``owner`` per ``entity``; a tie goes to the smallest owner.

    Pair counts are aggregated first (partial aggregation absorbs hot
    entities), then the winner is the minimum of (-count, owner).
    """
    pairs = df.where(F.col(entity).isNotNull() & F.col(owner).isNotNull()).groupBy(entity, owner).count()
    best = pairs.groupBy(entity).agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col(owner).alias("o"))).alias("b"))
    return best.select(entity, F.col("b.o").alias(owner), (-F.col("b.neg")).cast("long").alias(count_out))


def top_bottom(
    df: DataFrame, value: str, k: int, tiebreak: Sequence[str], labels=("top", "bottom"), label_col="side"
) -> DataFrame:
    """The ``k`` rows with the largest and with the smallest ``value``, each numbered 1..k from the extreme.

    Ties are broken by ``tiebreak`` ascending at both ends.
    """
    tb = [F.col(t).asc() for t in tiebreak]
    hi_order = [F.col(value).desc_nulls_last()] + tb
    lo_order = [F.col(value).asc_nulls_last()] + tb
    top = df.orderBy(*hi_order).limit(k).withColumn("position", F.row_number().over(Window.orderBy(*hi_order)))
    bot = df.orderBy(*lo_order).limit(k).withColumn("position", F.row_number().over(Window.orderBy(*lo_order)))
    return top.withColumn(label_col, F.lit(labels[0])).unionByName(bot.withColumn(label_col, F.lit(labels[1])))


def top_bottom_by(
    df: DataFrame, by: Sequence[str], value: str, k: int, tiebreak: Sequence[str], labels=("best", "worst"), label_col="side"
) -> DataFrame:
    """Per group, the ``k`` largest and ``k`` smallest rows numbered from the extreme (group-limited windows)."""
    by = as_list(by)
    tb = [F.col(t).asc() for t in tiebreak]
    out = []
    for label, first in ((labels[0], F.col(value).desc_nulls_last()), (labels[1], F.col(value).asc_nulls_last())):
        w = Window.partitionBy(*by).orderBy(first, *tb)
        out.append(
            df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k).withColumn(label_col, F.lit(label))
        )
    return out[0].unionByName(out[1])


def histogram(df: DataFrame, value, bins: int, by: Sequence[str] = (), count_out: str = "count") -> DataFrame:
    """Equal-width histogram from min to max per group; the last bin is closed; empty bins count 0.

    When min equals max the range is widened by 0.5 on each side.  Bin b
    (1..bins) covers [lower, upper).  The bin spine is built from the one-row
    per group range, so every bin is present.
    """
    by = as_list(by)
    v = col(value).cast("double")
    base = df.select(*by, v.alias("__v")).where(F.col("__v").isNotNull())
    rng = base.groupBy(*by).agg(F.min("__v").alias("__lo0"), F.max("__v").alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    rng = rng.select(
        *by,
        F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
        F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    j = join_null_safe(base, rng, by) if by else base.crossJoin(F.broadcast(rng))
    raw = F.floor((F.col("__v") - F.col("__lo")) / F.col("__w")).cast("int") + 1
    b0 = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lower = F.col("__lo") + (b0 - 1) * F.col("__w")
    upper = F.col("__lo") + b0 * F.col("__w")
    # Keep the bin consistent with its printed bounds at floating-point edges.
    b1 = F.when((F.col("__v") < lower) & (b0 > 1), b0 - 1).when((F.col("__v") >= upper) & (b0 < bins), b0 + 1).otherwise(b0)
    counts = j.groupBy(*by, b1.alias("bin")).agg(F.count(F.lit(1)).alias(count_out))
    spine = rng.select(*by, "__lo", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = join_null_safe(spine, counts, by + ["bin"], "left")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
        F.coalesce(F.col(count_out), F.lit(0)).cast("long").alias(count_out),
    )



def latest_valid(df: DataFrame, t: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group, the latest ``t`` where ``value`` is non-null, that value, and the count of such rows."""
    by = as_list(by)
    ok = F.col(value).isNotNull() & F.col(t).isNotNull()
    return df.groupBy(*by).agg(
        F.max(F.when(ok, F.col(t))).alias("latest_t"),
        F.max_by(F.col(value), F.when(ok, F.col(t))).alias("latest_value"),
        F.count_if(ok).alias("valid_count"),
    )
