"""Players over time: rolling audiences, ordered onboarding, falls of the wallet, and gear read every day.

Each job first reduces a player's events to what the calendar bounds (days,
hours, or distinct seconds), so a busy account never brings all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dist import log_gamma
from ..functions.numeric import case_label, safe_ratio
from ..operators.order import exact_median
from .product import OVERPOWERED, UNDERPOWERED, with_hours

AUDIENCES = {"dau": 1, "wau": 7, "mau": 28}
ONBOARDING = ("Installed", "Played a match", "Returned", "Paid")


def rolling_active_players(sessions: DataFrame) -> DataFrame:
    """Players active on each date, in the 7 days and in the 28 days up to it, and the daily share of the latter.

    An active day counts for as many dates as the audience is long.  Where a
    player's stretches overlap they become one, and the counts follow from the
    dates on which stretches start and end: no date looks back at its window.
    """
    days = sessions.where(F.col("session_time").isNotNull()).groupBy("player_id").agg(F.array_sort(F.collect_set(F.to_date("session_time"))).alias("days"))

    def changes(name: str, length: int):
        day = lambda i: F.get("days", i)
        starts = F.filter("days", lambda d, i: (i == 0) | (day(i - 1) <= F.date_sub(d, length)))
        ends = F.filter("days", lambda d, i: (i == F.size("days") - 1) | (day(i + 1) >= F.date_add(d, length)))
        change = lambda date, by: F.struct(date.alias("date"), *[F.lit(by if n == name else 0).alias(n) for n in AUDIENCES])
        return F.concat(F.transform(starts, lambda d: change(d, 1)), F.transform(ends, lambda d: change(F.date_add(d, length), -1)))

    changed = days.select(F.inline(F.concat(*[changes(n, length) for n, length in AUDIENCES.items()])))
    changed = changed.groupBy("date").agg(*[F.sum(n).alias(n) for n in AUDIENCES])
    last = F.date_sub(F.max("date"), max(AUDIENCES.values()))
    calendar = changed.agg(F.min("date").alias("first"), last.alias("last")).select(F.explode(F.sequence("first", "last")).alias("date"))
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per calendar date
    d = calendar.join(changed, "date", "left").select("date", *[F.sum(F.coalesce(n, F.lit(0))).over(upto).cast("long").alias(n) for n in AUDIENCES])
    return d.withColumn("stickiness", safe_ratio("dau", "mau"))


def wallet_deepest_fall(ledger: DataFrame) -> DataFrame:
    """Each player's deepest fall of the wallet below an earlier peak, and the entry that hit bottom first.

    A player's hour is summed up by its total, highest and lowest balance and
    deepest fall, all relative to its start.  These sums are put in order per
    player, so entries are only ordered within an hour.
    """
    d = with_hours(ledger.where(F.col("txn_time").isNotNull())).select("player_id", "txn_id", "txn_time", "amount", "hour")
    entries = Window.partitionBy("player_id", "hour").orderBy("txn_time", "txn_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("balance", F.sum("amount").over(entries)).withColumn("peak", F.max("balance").over(entries))
    lowest = lambda value: F.min(F.struct(value.alias("value"), "txn_time", "txn_id", "balance"))
    hours = d.groupBy("player_id", "hour").agg(
        F.sum("amount").alias("total"), F.max("balance").alias("top"),
        lowest(F.col("balance")).alias("low"), lowest(F.col("balance") - F.col("peak")).alias("drop"),
    )
    before = Window.partitionBy("player_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("opening", F.coalesce(F.sum("total").over(before), F.lit(0)))
    hours = hours.withColumn("earlier_peak", F.greatest(F.lit(0), F.max(F.col("opening") + F.col("top")).over(before)))

    def fall(entry: str, change):
        e = F.col(entry)
        return F.struct(change.alias("change"), e["txn_time"].alias("txn_time"), e["txn_id"].alias("txn_id"), (F.col("opening") + e["balance"]).alias("balance"))

    below_earlier = F.col("opening") + F.col("low.value") - F.col("earlier_peak")
    deepest = F.min(F.least(fall("low", below_earlier), fall("drop", F.col("drop.value"))))
    d = hours.groupBy("player_id").agg(deepest.alias("at")).withColumn("deepest_fall", (-F.col("at.change")).cast("long"))
    fell = lambda c: F.when(F.col("deepest_fall") > 0, c)
    return d.select(
        "player_id", "deepest_fall", fell(F.col("at.balance") + F.col("deepest_fall")).cast("long").alias("peak_balance"),
        fell(F.col("at.balance")).cast("long").alias("trough_balance"), fell(F.col("at.txn_time")).alias("trough_time"),
    )


def onboarding_sequence(players: DataFrame, sessions: DataFrame, matches: DataFrame, purchases: DataFrame, days: int = 7) -> DataFrame:
    """Players who install, play, return and pay in this order, each step at most ``days`` after the one before.

    Any event may carry a chain on, not only a player's first.  So each step
    opens stretches of time in which the next one counts, which are joined where
    they overlap.  Events meet them once per distinct second.
    """
    reach = lambda time: F.timestamp_add("DAY", F.lit(days), time)
    installs = players.where(F.col("install_date").isNotNull()).select("player_id", F.col("install_date").alias("install"))
    steps = [
        matches.select("player_id", F.col("match_time").alias("time")),
        sessions.where(F.col("day_since_install") >= 1).select("player_id", F.col("session_time").alias("time")),
        purchases.select("player_id", F.col("purchase_time").alias("time")),
    ]
    stretches = installs.select("*", F.col("install").alias("since"), reach(F.col("install")).alias("until"))
    reached = installs.select(F.lit(1).alias("step_order"), F.lit(0.0).alias("hours"))
    earlier = Window.partitionBy("player_id").orderBy("since")
    for order, events in enumerate(steps, 2):
        met = events.where(F.col("time").isNotNull()).distinct().join(stretches, "player_id").where(F.col("time").between(F.col("since"), F.col("until")))
        # Events of one day are closer than ``days``, so their stretches are one.
        daily = met.groupBy("player_id", "install", F.to_date("time").alias("day")).agg(F.min("time").alias("since"), reach(F.max("time")).alias("until"))
        apart = F.coalesce(F.col("since") > F.lag("until").over(earlier), F.lit(True)).cast("int")
        joined = daily.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(earlier))
        stretches = joined.groupBy("player_id", "install", "stretch").agg(F.min("since").alias("since"), F.max("until").alias("until"))
        first = stretches.groupBy("player_id", "install").agg(F.min("since").alias("first"))
        reached = reached.unionByName(first.select(F.lit(order).alias("step_order"), (F.timestamp_diff("SECOND", F.col("install"), F.col("first")) / 3600).alias("hours")))
    names = F.inline(F.array(*[F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step")) for i, name in enumerate(ONBOARDING, 1)]))
    d = players.sparkSession.range(1).select(names).join(reached.groupBy("step_order").agg(F.count(F.lit(1)).alias("players")), "step_order", "left")
    d = d.join(exact_median(reached, "hours", ["step_order"], out="median_hours"), "step_order", "left").withColumn("players", F.coalesce("players", F.lit(0)).cast("long"))
    ordered = Window.orderBy("step_order")  # four rows
    return d.select(
        "step_order", "step", "players", (100 * safe_ratio("players", F.first("players").over(ordered))).alias("pct_of_installs"),
        (100 * safe_ratio("players", F.lag("players").over(ordered))).alias("pct_of_previous"), "median_hours",
    )


def item_balance_monitor(matches: DataFrame, level: float = 0.05) -> DataFrame:
    """Wins of each item up to each date, with a p-value against fair odds that holds however often it is read.

    The evidence against 50% is the mean likelihood over all win rates, divided by that of 50%.  Under
    fair odds it exceeds ``1 / p`` at any time with a probability of at most p.
    """
    daily = matches.where(F.col("match_time").isNotNull()).groupBy(F.col("item_equipped").alias("item_name"), F.to_date("match_time").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("won").alias("w")
    )
    upto = Window.partitionBy("item_name").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per item and date
    d = daily.select("item_name", "date", F.sum("n").over(upto).alias("matches"), F.sum("w").over(upto).cast("long").alias("wins"))
    n, w = F.col("matches"), F.col("wins")
    d = d.withColumn("evidence", n * F.log(F.lit(2.0)) + log_gamma(w + 1) + log_gamma(n - w + 1) - log_gamma(n + 2))
    p = F.least(F.lit(1.0), F.exp(-F.max("evidence").over(upto)))
    d = d.select("item_name", "date", "matches", "wins", (w / n).alias("win_rate"), F.when(p >= 1e-300, p).otherwise(0.0).alias("p_value"))
    labels = [(F.col("p_value") > level, "balanced"), (F.col("win_rate") >= 0.55, OVERPOWERED), (F.col("win_rate") <= 0.45, UNDERPOWERED)]
    return d.withColumn("verdict", case_label(labels, "skewed (sig., small)"))
