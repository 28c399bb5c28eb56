"""How long players stay, and what they are worth.

Observation ends with the latest session, so players who installed late are
treated as unfinished rather than as lost or worthless.  Players are reduced to
one row each before anything is joined.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import elapsed_days
from ..operators.ml import stratified_split
from .product import EARLY_FEATURES, _money

CHURN_DAYS = 14
VALUE_DAYS = 30
# Platforms and channels are hashed to this many codes, however many tracking strings there are.
CATEGORY_CODES = 32


def churn_survival(players: DataFrame, sessions: DataFrame, quiet_days: int = CHURN_DAYS) -> DataFrame:
    """Kaplan-Meier survival of player lifetimes per platform.

    A lifetime ends with the last active day.  It counts as over when more than
    ``quiet_days`` without a session follow it, and as unfinished otherwise.
    """
    lifetimes = sessions.groupBy("player_id").agg(F.max("day_since_install").alias("day"))
    last = sessions.agg(F.to_date(F.max("session_time")).alias("__last"))
    d = players.where(F.col("install_date").isNotNull()).select("player_id", "platform", F.to_date("install_date").alias("__date"))
    d = d.join(lifetimes, "player_id", "left").withColumn("day", F.coalesce("day", F.lit(0)).cast("long")).crossJoin(F.broadcast(last))
    over = F.date_add("__date", F.col("day").cast("int")) < F.date_sub("__last", quiet_days)
    days = d.groupBy("platform", "day").agg(F.count(F.lit(1)).alias("__players"), F.count_if(over).alias("churned"))
    # One row per platform and day of age: small windows.
    by_day = Window.partitionBy("platform").orderBy("day")
    days = days.withColumn("at_risk", F.sum("__players").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    kept = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.where(F.col("churned") > 0).select("platform", "day", "at_risk", "churned", kept.alias("survival"))


def channel_ltv_curve(players: DataFrame, sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Running revenue per install by acquisition channel and day of age.

    Each age is averaged over the players who were observed through all of it.
    """
    end = sessions.agg(F.max("session_time").alias("__end"))
    d = players.where(F.col("install_date").isNotNull()).select("player_id", "acquisition_channel", "install_date").crossJoin(F.broadcast(end))
    d = d.withColumn("__last", (elapsed_days("install_date", "__end") - 1).cast("int")).where(F.col("__last") >= 0)
    counts = d.groupBy("acquisition_channel", F.col("__last").alias("age_day")).agg(F.count(F.lit(1)).alias("__n"))
    ages = counts.groupBy("acquisition_channel").agg(F.max("age_day").alias("__max"))
    ages = ages.select("acquisition_channel", F.explode(F.sequence(F.lit(0), F.col("__max"))).alias("age_day"))
    bought = purchases.where(F.col("purchase_time").isNotNull() & F.col("usd_amount").isNotNull()).join(d, "player_id")
    bought = bought.withColumn("age_day", elapsed_days("install_date", "purchase_time").cast("int")).where(F.col("age_day").between(0, F.col("__last")))
    revenue = bought.groupBy("acquisition_channel", "age_day").agg(_money("usd_amount").cast("double").alias("__usd"))
    key = ["acquisition_channel", "age_day"]
    curve = ages.join(counts, key, "left").join(revenue, key, "left")
    # One row per channel and day of age: small windows.
    by_age = Window.partitionBy("acquisition_channel").orderBy("age_day")
    curve = curve.select(
        *key, F.sum("__n").over(by_age.rowsBetween(0, Window.unboundedFollowing)).alias("installs"),
        F.coalesce("__usd", F.lit(0.0)).alias("revenue_usd"),
    )
    running = F.sum(F.col("revenue_usd") / F.col("installs")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return curve.withColumn("ltv_usd", running)


def predicted_ltv(
    features: DataFrame, players: DataFrame, sessions: DataFrame, purchases: DataFrame, days: int = VALUE_DAYS, test: float = 0.3, seed: int = 42
) -> DataFrame:
    """Spend in the first ``days`` days of held-out players, beside a forecast from their early behaviour.

    Only players observed for that long take part.  The forecast is the mean of
    a forest of regression trees; a tree answers with the mean spend of like
    players, so forecasts are never negative and keep the overall level.
    """
    last = sessions.agg(F.max("session_time").alias("__end"))
    limit = F.timestamp_add("HOUR", F.lit(24 * days), F.col("install_date"))
    observed = players.select("player_id", "install_date").crossJoin(F.broadcast(last)).where(limit <= F.col("__end"))
    in_time = (F.col("purchase_time") >= F.col("install_date")) & (F.col("purchase_time") < limit)
    spend = purchases.join(observed, "player_id").where(in_time).groupBy("player_id").agg(_money("usd_amount").cast("double").alias("actual_usd"))
    d = features.join(observed.select("player_id"), "player_id").join(spend, "player_id", "left")
    d = d.select(
        "player_id", F.coalesce("actual_usd", F.lit(0.0)).alias("actual_usd"), *[F.col(c).cast("double").alias(c) for c in EARLY_FEATURES],
        *[F.pmod(F.xxhash64(c), F.lit(CATEGORY_CODES)).cast("double").alias(f"__{c}") for c in ("platform", "acquisition_channel")],
    )
    d = stratified_split(d.withColumn("__spent", (F.col("actual_usd") > 0).cast("int")), "__spent", "player_id", test=test, seed=seed)
    inputs = [*EARLY_FEATURES, "__platform", "__acquisition_channel"]
    d = VectorAssembler(inputCols=inputs, outputCol="__inputs").transform(d).persist()
    forest = RandomForestRegressor(featuresCol="__inputs", labelCol="actual_usd", predictionCol="predicted_usd", numTrees=30, maxDepth=5, seed=seed)
    model = forest.fit(d.where(~F.col("is_test")))
    d.unpersist()
    return model.transform(d.where("is_test")).select("player_id", "actual_usd", "predicted_usd")
