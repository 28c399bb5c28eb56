"""Product (game telemetry) study: installs, sessions, matches, coin ledger, purchases, gear.

Cleaning drops exact repeats first, then unifies spellings and parses times.
The economy is read from the signed coin ledger (sources positive, sinks
negative); engagement from sessions; monetisation from purchases; balance
of gear from match outcomes.  Per-player work is keyed by ``player_id``;
one farming account can hold a large share of all rows, so per-player
ordered work is split into (player, hour) chunks and everything else is
aggregated before it is joined.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import case_label, round_half_even, round_half_up, safe_ratio
from ..functions.text import title_case
from ..functions.time import TIMESTAMP_FORMATS, calendar_parts, elapsed_days, format_date, parse_timestamp
from ..operators import ml
from ..operators.common import join_null_safe
from ..operators.clean import dedupe_rows, fill_constant, null_out_of_range
from ..operators.order import exact_median, roc_auc
from ..operators.profile import cleaning_audit, column_totals, distinct_rows, union_all
from ..operators.relational import flag_membership
from ..operators.stats import accuracy, confusion_matrix, proportion_ztest, wilson_interval
from ..session import shared_dir
from ..sources import read_csv, read_table, write_tables

ISO_TIME = ["yyyy-MM-dd HH:mm:ss"]
# Ledger transaction types shown as their own columns in the daily pivot.
TXN_TYPES = (
    "quest_reward", "daily_login", "match_reward", "achievement",
    "item_purchase", "upgrade", "gacha_pull", "repair",
)
EARLY_DAYS = 3
RETENTION_DAYS = 30
ROLLING_RETENTION_DAYS = (1, 7)
PAY_TO_WIN_GAP = 0.03
OVERPOWERED, UNDERPOWERED = "OVERPOWERED", "UNDERPOWERED"
EARLY_FEATURES = ("early_sessions", "early_playmin", "early_matches")


def _money(c):
    """Sum money exactly (as decimals) so the total does not depend on row order."""
    return F.sum(F.col(c).cast("decimal(38,10)"))


# ---------------------------------------------------------------- cleaning


def clean_players(players: DataFrame) -> DataFrame:
    """Exact repeats dropped; platform title-cased; install time parsed; missing country/channel -> 'unknown'."""
    d = fill_constant(dedupe_rows(players), {"country": "unknown", "acquisition_channel": "unknown"})
    return d.select(
        "player_id",
        parse_timestamp("install_date", ISO_TIME).alias("install_date"),
        title_case("platform").alias("platform"),
        "country",
        "acquisition_channel",
    )


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Exact repeats dropped; two time formats parsed; negative durations become null."""
    d = null_out_of_range(dedupe_rows(sessions), "duration_min", lo=0)
    return d.select(
        "player_id",
        "day_since_install",
        "duration_min",
        parse_timestamp("session_time", TIMESTAMP_FORMATS).alias("session_time"),
    )


def clean_matches(matches: DataFrame) -> DataFrame:
    """Exact repeats dropped; item names title-cased; match time parsed."""
    d = dedupe_rows(matches)
    return d.select(
        "match_id", "player_id", parse_timestamp("match_time", ISO_TIME).alias("match_time"),
        title_case("item_equipped").alias("item_equipped"), "won", "match_duration_min",
    )


def _ledger(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(
        "txn_id", "player_id", parse_timestamp("txn_time", ISO_TIME).alias("txn_time"), "txn_type", "flow", "amount", *more
    )


def clean_coin_txns(coin_txns: DataFrame) -> DataFrame:
    """Exact repeats dropped; ledger time parsed (unparsed rows kept)."""
    return _ledger(dedupe_rows(coin_txns))


def clean_coin_hours(coin_txns: DataFrame) -> DataFrame:
    """The same ledger with each entry's hour, and all entries of a player's hour in one task.

    Repeats have the same player and time, so they are dropped there, and steps
    that work within a player's hour need no further exchange of the entries.
    """
    hours = coin_txns.withColumn("hour", F.date_trunc("hour", parse_timestamp("txn_time", ISO_TIME)))
    return _ledger(dedupe_rows(hours, by=["player_id", "hour"]), "hour")


def with_hours(ledger: DataFrame) -> DataFrame:
    """``ledger`` with each entry's hour, as it is if it comes from ``clean_coin_hours``."""
    return ledger if "hour" in ledger.columns else ledger.withColumn("hour", F.date_trunc("hour", "txn_time"))


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Exact repeats dropped; bundle names title-cased; time parsed; missing amounts stay missing."""
    d = dedupe_rows(purchases)
    return d.select(
        "purchase_id", "player_id", parse_timestamp("purchase_time", ISO_TIME).alias("purchase_time"),
        title_case("item_name").alias("item_name"), "payment_type", "usd_amount",
    )


def first_gear_rows(gear: DataFrame) -> DataFrame:
    """The catalogue with one row per title-cased item name, keeping the first row as read.

    The catalogue is a small fixed table, so reading order is its file order.
    """
    d = gear.withColumn("__pos", F.monotonically_increasing_id()).withColumn("item_name", title_case("item_name"))
    best = d.groupBy("item_name").agg(
        F.min_by(F.struct("slot", "base_price_soft", "design_power", "is_premium"), F.col("__pos")).alias("g")
    )
    return best.select("item_name", "g.slot", "g.is_premium", "g.base_price_soft", "g.design_power")


def product_cleaning_audit(players, sessions, matches, coin_txns, purchases, gear) -> DataFrame:
    """Rows touched by each telemetry cleaning rule, each counted after the earlier rules."""

    def changed(c):
        return ~F.col(c).eqNullSafe(title_case(c))

    def once(df, name, *counts):
        """The rows beyond the first of each set of equal ones, and ``counts`` over the others."""
        return distinct_rows(df, "__rows").agg(F.coalesce(F.sum(F.col("__rows") - 1), F.lit(0)).alias(name), *counts)

    parts = [
        once(coin_txns, "dup_coin_txns"),
        gear.groupBy("item_name").count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("dup_gear")),
        once(
            players, "dup_players",
            F.count_if(changed("platform")).alias("platform_respelled"),
            F.count_if(F.col("country").isNull()).alias("country_filled"),
            F.count_if(F.col("acquisition_channel").isNull()).alias("channel_filled"),
        ),
        once(matches, "dup_matches", F.count_if(changed("item_equipped")).alias("item_respelled")),
        once(purchases, "dup_purchases", F.count_if(changed("item_name")).alias("bundle_respelled")),
        once(
            sessions, "dup_sessions",
            F.count_if(parse_timestamp("session_time", TIMESTAMP_FORMATS).isNull()).alias("session_time_unparsed"),
            F.count_if(F.col("duration_min") < 0).alias("negative_duration"),
        ),
    ]
    one = parts[0]
    for part in parts[1:]:
        one = one.crossJoin(part)
    rules = [
        "dup_players", "dup_sessions", "dup_matches", "dup_coin_txns", "dup_purchases", "dup_gear",
        "platform_respelled", "item_respelled", "bundle_respelled", "session_time_unparsed",
        "negative_duration", "country_filled", "channel_filled",
    ]
    return cleaning_audit(one, [(r, r) for r in rules])


# ---------------------------------------------------------------- economy


def _timed_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("txn_time").isNotNull())


def currency_flow_balance(ledger: DataFrame) -> DataFrame:
    """Whole-ledger faucet and sink totals, net, recovery ratio and an inflation verdict."""
    d = _timed_ledger(ledger).agg(
        F.coalesce(F.sum(F.when(F.col("flow") == "source", F.col("amount"))), F.lit(0)).cast("long").alias("source_total"),
        F.coalesce(F.sum(F.when(F.col("flow") == "sink", F.col("amount"))), F.lit(0)).cast("long").alias("sink_total"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("net_total"),
    )
    return d.select(
        "*",
        F.when(F.col("source_total") != 0, F.abs(F.col("sink_total")) / F.col("source_total")).alias("recovery_ratio"),
        F.when(F.col("net_total") > 0, F.lit("INFLATION")).otherwise(F.lit("DEFLATION")).alias("regime"),
    )


def _player_net(ledger: DataFrame) -> DataFrame:
    return _timed_ledger(ledger).groupBy("player_id").agg(F.sum("amount").alias("net"))


def wallet_pressure(ledger: DataFrame) -> DataFrame:
    """Exact median per-player net coins and the share of players whose wallet grew."""
    net = _player_net(ledger)
    stats = net.agg(F.count(F.lit(1)).alias("players"), F.avg((F.col("net") > 0).cast("double")).alias("share_positive"))
    med = exact_median(net, "net", out="median_net")
    return stats.join(F.broadcast(med), F.lit(True), "left").select("players", "median_net", "share_positive")


def wallet_pressure_approx(ledger: DataFrame, accuracy_: int = 10000) -> DataFrame:
    """Approximate median per-player net (rank error 1/accuracy) with exact counts and share."""
    net = _player_net(ledger)
    return net.agg(
        F.count(F.lit(1)).alias("players"),
        F.percentile_approx(F.col("net"), 0.5, accuracy_).cast("double").alias("approx_median_net"),
        F.avg((F.col("net") > 0).cast("double")).alias("share_positive"),
    )


def running_wallet_balance(ledger: DataFrame) -> DataFrame:
    """Balance of each player's wallet after every ledger entry, in (txn_time, txn_id) order.

    Entries are cut into (player, hour) chunks.  Chunk totals, a small table,
    give each chunk its opening balance through a window over the player's
    hours; the running sum then only has to be computed inside each chunk,
    so a hot account is spread over as many tasks as it has active hours.
    The sums come before the join, which then finds the entries in order.
    """
    d = with_hours(_timed_ledger(ledger)).select("txn_id", "player_id", "txn_time", "amount", "hour")
    chunks = d.groupBy("player_id", "hour").agg(F.sum("amount").alias("__total"))
    before = Window.partitionBy("player_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = chunks.select("player_id", "hour", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__open"))
    within = (
        Window.partitionBy("player_id", "hour")
        .orderBy("txn_time", "txn_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    j = d.withColumn("__sum", F.sum("amount").over(within)).join(opening, ["player_id", "hour"])
    return j.select("txn_id", "player_id", "txn_time", "amount", (F.col("__open") + F.col("__sum")).cast("long").alias("wallet_balance"))


def wallet_balance_summary(ledger: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` players with the largest closing wallet: entry count, peak and final balance."""
    bal = running_wallet_balance(ledger)
    per = bal.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.max("wallet_balance").alias("peak_wallet"),
        F.sum("amount").cast("long").alias("final_wallet"),
    )
    order = [F.col("final_wallet").desc(), F.col("player_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "player_id", "n_txns", "peak_wallet", "final_wallet"
    )


def daily_txn_type_pivot(ledger: DataFrame) -> DataFrame:
    """Daily coin amount per transaction type (fixed columns) and the day's total."""
    d = _timed_ledger(ledger).withColumn("date", F.to_date("txn_time"))
    aggs = [
        F.coalesce(F.sum(F.when(F.col("txn_type") == t, F.col("amount"))), F.lit(0)).cast("long").alias(t) for t in TXN_TYPES
    ]
    return d.groupBy("date").agg(*aggs, F.sum("amount").cast("long").alias("total"))


def coin_flow_by_player_age(ledger: DataFrame, players: DataFrame) -> DataFrame:
    """Coins minted and drained per week since install; entries of unknown players share one row.

    The ledger is summed per player and hour before it meets installs.  A
    player's weeks begin in the same hour of every week, and only entries of that
    hour are compared one by one, by player and hour of the week.
    """
    hour_of_week = lambda time: F.floor(F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.date_trunc("hour", time))) % 168
    flow = lambda side: F.sum(F.when(F.col("flow") == side, F.col("amount"))).alias(side)
    sums = [flow("source"), flow("sink"), F.sum("amount").alias("net")]
    entries = _timed_ledger(ledger).select("player_id", "txn_time", "flow", "amount", hour_of_week(F.col("txn_time")).alias("__turn"))
    installs = players.select("player_id", "install_date", hour_of_week(F.col("install_date")).alias("__install_turn"))
    week = lambda time: F.floor(elapsed_days("install_date", time) / 7).alias("age_week")

    hourly = entries.groupBy("player_id", F.date_trunc("hour", "txn_time").alias("__hour"), "__turn").agg(*sums).join(installs, "player_id", "left")
    whole = hourly.where(~F.col("__turn").eqNullSafe(F.col("__install_turn"))).select("player_id", week("__hour"), "source", "sink", "net")
    turning = entries.join(installs.withColumnRenamed("__install_turn", "__turn"), ["player_id", "__turn"])
    turning = turning.groupBy("player_id", week("txn_time")).agg(*sums)
    per = whole.unionByName(turning).groupBy("age_week", "player_id").agg(*[F.sum(c).alias(c) for c in ("source", "sink", "net")])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    d = per.groupBy("age_week").agg(F.count("player_id").alias("players"), total("source").alias("faucet_coins"), total("sink").alias("sink_coins"), total("net").alias("net_coins"))
    return d.select("*", safe_ratio("net_coins", "players").alias("net_per_player"), safe_ratio(F.abs("sink_coins"), "faucet_coins").alias("recovery_ratio"))


# ---------------------------------------------------------------- gear balance


def _win_rates(d: DataFrame, keys: tuple[str, ...] = ("item_name",)) -> DataFrame:
    """Pick rate (of ``__all`` matches), win rate, Wilson interval, p-value and verdict of counted items."""
    wil = wilson_interval("wins", "matches")
    zt = proportion_ztest("wins", "matches", 0.5)
    d = d.select(
        *keys, "matches", "wins",
        (F.col("matches") / F.col("__all")).alias("pick_rate"),
        (F.col("wins") / F.col("matches")).alias("win_rate"),
        wil["ci_low"].alias("ci_low"), wil["ci_high"].alias("ci_high"),
        zt["p_value"].alias("p_value"),
    )
    verdict = case_label(
        [
            ((F.col("ci_low") > 0.5) & (F.col("win_rate") >= 0.55), OVERPOWERED),
            ((F.col("ci_high") < 0.5) & (F.col("win_rate") <= 0.45), UNDERPOWERED),
            ((F.col("ci_low") > 0.5) | (F.col("ci_high") < 0.5), "skewed (sig., small)"),
        ],
        "balanced",
    )
    return d.withColumn("verdict", verdict)


def item_balance_by_platform(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Win rates and verdicts per platform, and whether an item is overpowered on every known platform.

    Matches are counted per player before they meet the platforms, so a busy
    account brings one row per item.
    """
    per = matches.groupBy("player_id", F.col("item_equipped").alias("item_name")).agg(F.count(F.lit(1)).alias("__n"), F.sum("won").alias("__w"))
    per = per.join(players.select("player_id", "platform"), "player_id", "left").groupBy("platform", "item_name").agg(
        F.sum("__n").alias("matches"), F.sum("__w").cast("long").alias("wins")
    )
    # One row per platform and item of the catalogue: small windows.
    d = _win_rates(per.withColumn("__all", F.sum("matches").over(Window.partitionBy("platform"))), ("platform", "item_name"))
    strong = F.when(F.col("platform").isNotNull(), F.col("verdict") == OVERPOWERED)
    return d.withColumn("overpowered_everywhere", F.coalesce(F.min(strong).over(Window.partitionBy("item_name")), F.lit(False)))


def item_balance(matches: DataFrame, gear: DataFrame) -> DataFrame:
    """Per item: pick rate, win rate, Wilson 95% interval, z-test p-value against 50%, verdict, attributes."""
    per = matches.groupBy(F.col("item_equipped").alias("item_name")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("won").cast("long").alias("wins")
    )
    total = matches.agg(F.count(F.lit(1)).alias("__all"))
    d = per.crossJoin(F.broadcast(total))
    d = _win_rates(d)
    # The catalogue is a fixed table of a few rows.
    return d.join(F.broadcast(first_gear_rows(gear)), "item_name", "left").select(
        "item_name", "matches", "wins", "pick_rate", "win_rate", "ci_low", "ci_high", "p_value", "verdict",
        "slot", "is_premium", "base_price_soft", "design_power",
    )


def item_win_rank(matches: DataFrame) -> DataFrame:
    """Items ranked by win rate: match count, win percent to one place, rank with gaps on ties."""
    per = matches.groupBy(F.col("item_equipped").alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("won").alias("__rate")
    )
    # One row per item of the catalogue: a small window.
    return per.select(
        "item", "n", round_half_up(F.col("__rate") * 100, 1).alias("win_pct"),
        F.rank().over(Window.orderBy(F.col("__rate").desc())).cast("int").alias("power_rank"),
    )


def item_control_chart(matches: DataFrame) -> DataFrame:
    """Weekly win rate per item with three-sigma limits around the item's overall rate."""
    week = F.to_date(F.date_trunc("week", "match_time")).alias("week")
    d = matches.where(F.col("match_time").isNotNull()).groupBy(F.col("item_equipped").alias("item_name"), week).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("won").cast("long").alias("wins")
    )
    # One row per item and week: small windows.
    item = Window.partitionBy("item_name")
    d = d.select("*", (F.col("wins") / F.col("matches")).alias("win_rate"), (F.sum("wins").over(item) / F.sum("matches").over(item)).alias("center"))
    reach = 3 * F.sqrt(F.col("center") * (1 - F.col("center")) / F.col("matches"))
    d = d.select("*", F.greatest(F.col("center") - reach, F.lit(0.0)).alias("lower"), F.least(F.col("center") + reach, F.lit(1.0)).alias("upper"))
    return d.withColumn("signal", case_label([(F.col("win_rate") > F.col("upper"), "above"), (F.col("win_rate") < F.col("lower"), "below")], "in control"))


def skill_adjusted_item_balance(matches: DataFrame) -> DataFrame:
    """Win rate per item against the rate that the same players reach with other items.

    Matches are counted per player and item first, so a busy account brings one
    row per item.  A match counts if its player also played with another item.
    """
    per = matches.groupBy("player_id", F.col("item_equipped").alias("item_name")).agg(F.count(F.lit(1)).alias("__n"), F.sum("won").alias("__w"))
    player = Window.partitionBy("player_id")
    per = per.withColumn("__others", F.sum("__n").over(player) - F.col("__n")).withColumn("__other_wins", F.sum("__w").over(player) - F.col("__w"))
    fair = F.col("__others") > 0
    d = per.groupBy("item_name").agg(
        F.coalesce(F.sum(F.when(fair, F.col("__n"))), F.lit(0)).alias("matches"), F.sum(F.when(fair, F.col("__w"))).alias("__wins"),
        F.sum(F.when(fair, F.col("__n") * F.col("__other_wins") / F.col("__others"))).alias("__expected"), (F.sum("__w") / F.sum("__n")).alias("raw_win_rate"),
    )
    rate, expected = safe_ratio("__wins", "matches"), safe_ratio("__expected", "matches")
    return d.select("item_name", "matches", rate.alias("win_rate"), expected.alias("expected_rate"), (rate - expected).alias("skill_free_lift"), "raw_win_rate")


def premium_gap(balance: DataFrame) -> DataFrame:
    """Unweighted mean win rate of premium against free items and a pay-to-win verdict."""
    d = balance.where(F.col("is_premium").isNotNull()).agg(
        F.avg(F.when(F.col("is_premium"), F.col("win_rate"))).alias("premium_win_rate"),
        F.avg(F.when(~F.col("is_premium"), F.col("win_rate"))).alias("free_win_rate"),
    )
    gap = F.col("premium_win_rate") - F.col("free_win_rate")
    return d.select(
        "premium_win_rate", "free_win_rate", gap.alias("gap"),
        F.when(gap > PAY_TO_WIN_GAP, F.lit("PAY-TO-WIN risk")).when(gap.isNotNull(), F.lit("roughly fair")).alias("verdict"),
    )


def dim_item(balance: DataFrame) -> DataFrame:
    """Item mart: the balance in percent to two places; p-value unrounded; verdict as decided."""

    def pct(c):
        return round_half_even(F.col(c) * 100, 2)

    return balance.select(
        "item_name", "slot", "is_premium", "base_price_soft", "design_power", "matches",
        pct("pick_rate").alias("pick_rate_pct"), pct("win_rate").alias("win_rate_pct"),
        pct("ci_low").alias("ci_low_pct"), pct("ci_high").alias("ci_high_pct"), "p_value", "verdict",
    )


# ---------------------------------------------------------------- engagement


def daily_active_users(sessions: DataFrame) -> DataFrame:
    """Distinct players per calendar day; the earliest day with the most players is the peak."""
    daily = (
        sessions.where(F.col("session_time").isNotNull())
        .groupBy(F.to_date("session_time").alias("date"))
        .agg(F.count_distinct("player_id").alias("dau"))
    )
    peak = daily.agg(F.min_by("date", F.struct(-F.col("dau"), F.col("date"))).alias("__peak"))
    return daily.crossJoin(F.broadcast(peak)).select("date", "dau", (F.col("date") == F.col("__peak")).alias("is_peak"))


def player_activity_readout(sessions: DataFrame) -> DataFrame:
    """Mean and peak daily players, and the share of a period's players seen on a typical day, per month and overall."""
    seen = sessions.where(F.col("session_time").isNotNull()).select("player_id", F.to_date("session_time").alias("date")).distinct()
    periods = F.explode(F.array(format_date("date", "yyyy-MM"), F.lit("ALL"))).alias("period")
    daily = seen.groupBy("date").agg(F.count("player_id").alias("__dau")).select("date", "__dau", periods)
    days = daily.groupBy("period").agg(
        F.count(F.lit(1)).alias("active_days"), F.avg("__dau").alias("mean_dau"), F.max("__dau").alias("peak_dau"),
        F.min_by("date", F.struct(-F.col("__dau"), F.col("date"))).alias("peak_date"),
    )
    people = seen.select("player_id", periods).distinct().groupBy("period").agg(F.count("player_id").alias("active_players"))
    return days.join(people, "period").withColumn("stickiness", safe_ratio("mean_dau", "active_players"))


def cohort_retention(players: DataFrame, sessions: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Exact-day retention per install week, over the players installed early enough to be seen on that day."""
    installs = players.where(F.col("install_date").isNotNull()).select("player_id", F.to_date("install_date").alias("__date"))
    last = sessions.agg(F.to_date(F.max("session_time")).alias("__last"))
    week = F.trunc("__date", "week").alias("cohort_week")
    in_time = F.date_add("__date", F.col("day")) <= F.col("__last")
    eligible = installs.groupBy("__date").agg(F.count(F.lit(1)).alias("__n")).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days))))
    eligible = eligible.crossJoin(F.broadcast(last)).where(in_time).groupBy(week, "day").agg(F.sum("__n").alias("eligible"))
    active = sessions.where(F.col("day_since_install").between(0, days)).select("player_id", F.col("day_since_install").cast("int").alias("day")).distinct()
    active = active.join(installs, "player_id").crossJoin(F.broadcast(last)).where(in_time).groupBy(week, "day").agg(F.count(F.lit(1)).alias("active"))
    d = eligible.join(active, ["cohort_week", "day"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("long"))
    return d.select("cohort_week", "day", "eligible", "active", (F.col("active") / F.col("eligible")).alias("retention"))


def retention_curve(players: DataFrame, sessions: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Share of all installs active on exactly day d since install, d = 0..days (no censoring)."""
    spark = players.sparkSession
    active = (
        sessions.where(F.col("day_since_install").between(0, days))
        .groupBy(F.col("day_since_install").cast("int").alias("day"))
        .agg(F.count_distinct("player_id").alias("players_active"))
    )
    installs = players.agg(F.count_distinct("player_id").alias("__installs"))
    spine = spark.range(0, days + 1).select(F.col("id").cast("int").alias("day"))
    d = spine.join(active, "day", "left").crossJoin(F.broadcast(installs))
    return d.select(
        "day",
        F.coalesce("players_active", F.lit(0)).cast("long").alias("players_active"),
        safe_ratio(F.coalesce("players_active", F.lit(0)), "__installs").alias("retention"),
    )


def player_active_days(sessions: DataFrame) -> DataFrame:
    """Ascending distinct active days per player (bounded by the calendar span, not by row counts)."""
    d = sessions.where(F.col("day_since_install").isNotNull()).groupBy("player_id").agg(
        F.sort_array(F.collect_set("day_since_install")).alias("active_days")
    )
    return d.select("player_id", "active_days", F.size("active_days").cast("int").alias("n_active_days"))


def install_funnel(players, sessions, matches, purchases) -> DataFrame:
    """Installed, played, returned on day 1, paid: independent distinct-player counts as a percent of installs."""
    stages = [
        (1, "Installed", players),
        (2, "Played a match", matches),
        (3, "Returned D1", sessions.where(F.col("day_since_install") == 1)),
        (4, "Ever paid", purchases),
    ]
    counts = None
    for order, name, df in stages:
        c = df.agg(F.count_distinct("player_id").alias("players")).select(
            F.lit(order).cast("int").alias("stage_order"), F.lit(name).alias("stage"), "players"
        )
        counts = c if counts is None else counts.unionByName(c)
    installed = counts.where(F.col("stage_order") == 1).select(F.col("players").alias("__installed"))
    return counts.crossJoin(F.broadcast(installed)).select(
        "stage_order", "stage", "players", (100.0 * safe_ratio("players", "__installed")).alias("pct_of_installs")
    )


def early_features(players, sessions, matches, purchases, days: int = EARLY_DAYS) -> DataFrame:
    """Per installed player: sessions, minutes and matches in the first ``days`` days, and the payer flag.

    Session days count up to ``days`` with no lower bound; match age is
    whole elapsed 24-hour periods since install.  Matches are counted per
    player and hour before they meet installs.  Only those in the hour in which
    a player's early time ends are compared one by one, by player and hour, so
    no task holds all matches of a busy account.  Minutes are added as
    decimals, so equal totals are equal in any row order.
    """
    sess = sessions.where(F.col("day_since_install") <= days).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("early_sessions"), _money("duration_min").alias("early_playmin")
    )
    installs = players.select("player_id", "install_date").where(F.col("install_date").isNotNull())
    end = F.timestamp_add("DAY", F.lit(days + 1), F.col("install_date"))
    installs = installs.select("player_id", end.alias("__end"), F.date_trunc("hour", end).alias("__end_hour"))
    timed = matches.where(F.col("match_time").isNotNull()).select("player_id", "match_time", F.date_trunc("hour", "match_time").alias("__hour"))
    hourly = timed.groupBy("player_id", "__hour").agg(F.count(F.lit(1)).alias("__n"))
    whole = hourly.join(installs, "player_id").where(F.col("__hour") < F.col("__end_hour")).select("player_id", "__n")
    last = timed.join(installs.withColumnRenamed("__end_hour", "__hour"), ["player_id", "__hour"]).where(F.col("match_time") < F.col("__end"))
    m = whole.unionByName(last.select("player_id", F.lit(1).cast("long").alias("__n"))).groupBy("player_id").agg(F.sum("__n").alias("early_matches"))
    d = players.select("player_id", "platform", "acquisition_channel").join(sess, "player_id", "left").join(m, "player_id", "left")
    d = flag_membership(d, purchases, "player_id", "is_payer")
    return d.select(
        "player_id",
        F.coalesce("early_sessions", F.lit(0)).cast("long").alias("early_sessions"),
        F.coalesce("early_playmin", F.lit(0.0)).cast("double").alias("early_playmin"),
        F.coalesce("early_matches", F.lit(0)).cast("long").alias("early_matches"),
        "platform", "acquisition_channel", "is_payer",
    )


def payer_cohort_comparison(features: DataFrame) -> DataFrame:
    """Mean early behaviour of spenders and non-spenders, to one place."""
    d = features.groupBy("is_payer").agg(
        F.count(F.lit(1)).alias("players"),
        *[round_half_even(F.avg(f), 1).alias(f"avg_{f}") for f in EARLY_FEATURES],
    )
    return d.select(
        F.when(F.col("is_payer") == 1, F.lit("spender")).otherwise(F.lit("non-spender")).alias("cohort"),
        "players", "avg_early_sessions", "avg_early_playmin", "avg_early_matches",
    )


def monetization_summary(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Installs, payers, payer rate, revenue, revenue per install and per payer."""
    inst = players.agg(F.count_distinct("player_id").alias("installs"))
    pay = purchases.agg(F.count_distinct("player_id").alias("payers"), _money("usd_amount").alias("__rev"))
    d = inst.crossJoin(pay).withColumn("revenue_usd", F.coalesce(F.col("__rev"), F.lit(0)).cast("double"))
    return d.select(
        "installs", "payers", safe_ratio("payers", "installs").alias("payer_rate"), "revenue_usd",
        safe_ratio("revenue_usd", "installs").alias("arpu"), safe_ratio("revenue_usd", "payers").alias("arppu"),
    )


def early_signal_auc(features: DataFrame) -> DataFrame:
    """Exact ROC AUC of each early feature as a payer score (ties half), with the class sizes."""
    long = features.select(
        "is_payer",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("score")) for f in EARLY_FEATURES])),
    )
    auc = roc_auc(long, "is_payer", "score", by=["feature"])
    return auc.select("feature", "auc", F.col("positives").alias("payers"), F.col("negatives").alias("non_payers"))


def session_length_summary(sessions: DataFrame) -> DataFrame:
    """Count, mean, exact median, min and max of valid session minutes, and the count of missing ones."""
    d = sessions.agg(
        F.count("duration_min").alias("sessions"),
        F.count_if(F.col("duration_min").isNull()).alias("null_sessions"),
        F.avg("duration_min").alias("mean_min"),
        F.min("duration_min").alias("min_min"),
        F.max("duration_min").alias("max_min"),
    )
    med = exact_median(sessions, "duration_min", out="median_min")
    return d.join(F.broadcast(med), F.lit(True), "left").select(
        "sessions", "null_sessions", "mean_min", "median_min", "min_min", "max_min"
    )


def player_mix(players: DataFrame) -> DataFrame:
    """Players per platform and per acquisition channel, with their percent of all players."""
    long = players.select(
        F.inline(
            F.array(
                F.struct(F.lit("platform").alias("dimension"), F.col("platform").alias("value")),
                F.struct(F.lit("acquisition_channel").alias("dimension"), F.col("acquisition_channel").alias("value")),
            )
        )
    )
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("players"))
    total = players.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "dimension", "value", "players", (100.0 * F.col("players") / F.col("__total")).alias("pct")
    )


# ---------------------------------------------------------------- payer model


def payer_model(features: DataFrame, seed: int = 42, test: float = 0.3):
    """Encode, split 70/30 per class (seeded), fit a class-balanced L2 logistic model, score held-out players.

    Returns (scored held-out rows, fitted model, names of its features by position).
    The features and their split are written to the shared checkpoint folder, so they are computed once.
    """
    shared_dir(features.sparkSession)
    features = features.withColumns({c: F.col(c).cast("double") for c in EARLY_FEATURES}).checkpoint()
    split = ml.stratified_split(features, "is_payer", "player_id", test=test, seed=seed).checkpoint()
    encoded, cols, names = ml.one_hot(split, ["platform", "acquisition_channel"], EARLY_FEATURES)
    model, _ = ml.fit_logistic(encoded.where(~F.col("is_test")), "is_payer", cols)
    scored = ml.score_logistic(model, encoded.where(F.col("is_test")), cols)
    return scored.select("player_id", "is_payer", "probability", "predicted"), model, names


def payer_model_evaluation(scored: DataFrame) -> DataFrame:
    """Held-out accuracy, base payer rate, exact AUC and the 2 x 2 confusion counts, one row per metric."""
    acc = accuracy(scored, "is_payer", "predicted")
    auc = roc_auc(scored, "is_payer", "probability").select("auc")
    cm = confusion_matrix(scored, "is_payer", "predicted")
    one = acc.crossJoin(auc).crossJoin(cm)
    metrics = ["accuracy", "base_rate", "auc", "tn", "fp", "fn", "tp"]
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    )


# ---------------------------------------------------------------- marts


def dim_player(players, features, purchases, sessions) -> DataFrame:
    """Player mart: attributes, payer flag, early features, lifetime spend, last active day."""
    spend = purchases.groupBy("player_id").agg(_money("usd_amount").alias("__usd"))
    last = sessions.groupBy("player_id").agg(F.max("day_since_install").alias("__last"))
    d = players.join(features.select("player_id", "is_payer", *EARLY_FEATURES), "player_id", "left")
    d = d.join(spend, "player_id", "left").join(last, "player_id", "left")
    return d.select(
        "player_id", "install_date", "platform", "country", "acquisition_channel", "is_payer",
        "early_sessions", "early_matches", "early_playmin",
        round_half_even(F.coalesce(F.col("__usd").cast("double"), F.lit(0.0)), 2).alias("lifetime_usd"),
        F.coalesce("__last", F.lit(0)).cast("long").alias("last_active_day"),
    )


def rolling_retention(dim_players: DataFrame, days=ROLLING_RETENTION_DAYS) -> DataFrame:
    """Share of players whose last active day is at least N, for each N."""
    one = dim_players.agg(
        *[F.avg((F.col("last_active_day") >= n).cast("double")).alias(f"__d{n}") for n in days]
    )
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(n).cast("int").alias("day"), F.col(f"__d{n}").alias("retention")) for n in days]))
    )


def daily_economy(ledger, sessions, matches, purchases) -> DataFrame:
    """Daily faucet, sink, active players, matches and revenue; net, cumulative net and sink recovery.

    Each series is aggregated to days first, then the days are aligned by an
    outer union; the cumulative sum runs over the (small) daily table.
    """
    led = _timed_ledger(ledger).groupBy(F.to_date("txn_time").alias("date")).agg(
        F.sum(F.when(F.col("flow") == "source", F.col("amount"))).alias("faucet_coins"),
        F.sum(F.when(F.col("flow") == "sink", F.col("amount"))).alias("sink_coins"),
    )
    dau = sessions.where(F.col("session_time").isNotNull()).groupBy(F.to_date("session_time").alias("date")).agg(
        F.count_distinct("player_id").alias("dau")
    )
    mat = matches.where(F.col("match_time").isNotNull()).groupBy(F.to_date("match_time").alias("date")).agg(
        F.count(F.lit(1)).alias("matches")
    )
    rev = (
        purchases.where(F.col("purchase_time").isNotNull() & F.col("usd_amount").isNotNull())
        .groupBy(F.to_date("purchase_time").alias("date"))
        .agg(_money("usd_amount").alias("revenue_usd"))
    )
    aligned = (
        led.unionByName(dau, allowMissingColumns=True)
        .unionByName(mat, allowMissingColumns=True)
        .unionByName(rev, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("faucet_coins"), F.lit(0)).cast("long").alias("faucet_coins"),
            F.coalesce(F.sum("sink_coins"), F.lit(0)).cast("long").alias("sink_coins"),
            F.coalesce(F.sum("dau"), F.lit(0)).cast("long").alias("dau"),
            F.coalesce(F.sum("matches"), F.lit(0)).cast("long").alias("matches"),
            round_half_even(F.coalesce(F.sum("revenue_usd").cast("double"), F.lit(0.0)), 2).alias("revenue_usd"),
        )
    )
    net = F.col("faucet_coins") + F.col("sink_coins")
    # One row per calendar day: the running total is over a small table.
    run = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return aligned.select(
        "date", "faucet_coins", "sink_coins", "dau", "matches", "revenue_usd", net.alias("net_coins"),
        F.sum(net).over(run).cast("long").alias("cum_net_coins"),
        F.when(
            F.col("faucet_coins") != 0,
            round_half_even(-F.col("sink_coins") / F.col("faucet_coins") * 100, 1),
        ).alias("sink_recovery_pct"),
    )


def dim_date(daily: DataFrame) -> DataFrame:
    """Calendar parts of the dates present in the daily table only."""
    parts = calendar_parts("date")
    return daily.select(
        "date", parts["year"].cast("int").alias("year"), parts["month"].cast("int").alias("month"),
        parts["day"].cast("int").alias("day"), parts["weekday"].alias("weekday"), parts["week"].cast("int").alias("week"),
    )


def product_kpis(dim_players: DataFrame, daily: DataFrame, balance: DataFrame) -> DataFrame:
    """Headline game measures, each read from its own mart."""
    pay = dim_players.agg((F.avg("is_payer") * 100).alias("payer_pct"))
    ret = rolling_retention(dim_players).agg(
        (F.max(F.when(F.col("day") == 1, F.col("retention"))) * 100).alias("d1_pct"),
        (F.max(F.when(F.col("day") == 7, F.col("retention"))) * 100).alias("d7_pct"),
    )
    econ = daily.agg(
        F.avg("sink_recovery_pct").alias("mean_daily_recovery_pct"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
    )
    op = balance.agg(F.count_if(F.col("verdict") == OVERPOWERED).alias("overpowered_items"))
    return pay.crossJoin(ret).crossJoin(econ).crossJoin(op)


def product_kpis_by_segment(players: DataFrame, sessions: DataFrame, matches: DataFrame, ledger: DataFrame, purchases: DataFrame) -> DataFrame:
    """The headline measures for each pair of platform and channel, each of them alone, and everything (null: all).

    Facts are counted per player and day, or player and item, before they meet
    the player's platform and channel, so a busy account brings few rows.  Every
    slice then adds up its pairs' counts and forms daily ratios and verdicts from
    these sums.  Facts of unknown players count in everything only.
    """
    pair = ["platform", "acquisition_channel"]
    last = sessions.groupBy("player_id").agg(F.max("day_since_install").alias("__last"))
    people = flag_membership(players.select("player_id", *pair), purchases, "player_id", "__payer").join(last, "player_id", "left")
    stayed = lambda n: F.count_if(F.col("__last") >= n)
    people = people.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("players"), F.sum("__payer").alias("__payers"), *[stayed(n).alias(f"__d{n}") for n in ROLLING_RETENTION_DAYS]
    )

    side = lambda name: F.sum(F.when(F.col("flow") == name, F.col("amount")))
    coins = _timed_ledger(ledger).groupBy("player_id", F.to_date("txn_time").alias("date")).agg(side("source").alias("__source"), side("sink").alias("__sink"))
    spend = purchases.where(F.col("purchase_time").isNotNull()).groupBy("player_id", F.to_date("purchase_time").alias("date")).agg(_money("usd_amount").alias("__usd"))
    wins = matches.groupBy("player_id", F.col("item_equipped").alias("item_name")).agg(F.count(F.lit(1)).alias("matches"), F.sum("won").cast("long").alias("wins"))
    facts = coins.unionByName(spend, allowMissingColumns=True).unionByName(wins, allowMissingColumns=True)
    facts = facts.join(players.select("player_id", *pair, F.lit(True).alias("__known")), "player_id", "left")
    sums = lambda df, *keys: df.groupBy(*keys, "date", "item_name").agg(*[F.sum(c).alias(c) for c in ("__source", "__sink", "__usd", "matches", "wins")])

    def slices(df: DataFrame, known) -> DataFrame:
        """Each row once for every slice that holds it."""
        one = lambda *kept: F.struct(*[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(f"__{c}") for c in pair])
        held = F.when(known, F.array(one(*pair), one(pair[0]), one(pair[1]), one())).otherwise(F.array(one()))
        return df.select("*", F.inline(held)).drop(*pair).withColumnsRenamed({f"__{c}": c for c in pair})

    facts = sums(slices(sums(facts, *pair, "__known"), F.col("__known")), *pair)
    recovery = F.when(F.col("__source") != 0, round_half_even(-F.coalesce("__sink", F.lit(0)) / F.col("__source") * 100, 1))
    economy = facts.where(F.col("item_name").isNull()).groupBy(*pair).agg(
        F.avg(recovery).alias("mean_daily_recovery_pct"), F.sum(round_half_even(F.col("__usd"), 2)).alias("revenue_usd")
    )
    # Verdicts don't depend on pick rates, so all matches of an item stand for those of all items.
    items = _win_rates(facts.where(F.col("item_name").isNotNull()).withColumn("__all", F.col("matches")), (*pair, "item_name"))
    strong = items.groupBy(*pair).agg(F.count_if(F.col("verdict") == OVERPOWERED).alias("overpowered_items"))

    counts = ["players", "__payers", *[f"__d{n}" for n in ROLLING_RETENTION_DAYS]]
    d = slices(people, F.lit(True)).groupBy(*pair).agg(*[F.sum(c).alias(c) for c in counts])
    d = join_null_safe(join_null_safe(d, economy, pair, "left"), strong, pair, "left")
    share = lambda c: F.col(c) / F.col("players") * 100
    return d.select(
        *pair, "players", share("__payers").alias("payer_pct"), share("__d1").alias("d1_pct"), share("__d7").alias("d7_pct"), "mean_daily_recovery_pct",
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"), F.coalesce("overpowered_items", F.lit(0)).cast("long").alias("overpowered_items"),
    )


# ---------------------------------------------------------------- job inputs


class ProductTables:
    """The raw telemetry tables of one folder and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark, self.tables_dir, self.fmt = spark, tables_dir, fmt

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, self.fmt)

    @cached_property
    def players(self):
        return clean_players(self.raw("players"))

    @cached_property
    def sessions(self):
        return clean_sessions(self.raw("sessions"))

    @cached_property
    def matches(self):
        return clean_matches(self.raw("matches"))

    @cached_property
    def ledger(self):
        return clean_coin_txns(self.raw("coin_txns"))

    @cached_property
    def ledger_hours(self):
        return clean_coin_hours(self.raw("coin_txns"))

    @cached_property
    def purchases(self):
        return clean_purchases(self.raw("purchases"))

    @cached_property
    def gear(self):
        return self.raw("gear")

    @cached_property
    def features(self):
        return early_features(self.players, self.sessions, self.matches, self.purchases)

    @cached_property
    def balance(self):
        return item_balance(self.matches, self.gear)

    @cached_property
    def dim_player(self):
        return dim_player(self.players, self.features, self.purchases, self.sessions)

    @cached_property
    def daily(self):
        return daily_economy(self.ledger, self.sessions, self.matches, self.purchases)


def product_study(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean the telemetry, write the product marts, and return the daily economy fact table.

    Writes ``dim_item``, ``dim_player``, ``dim_date`` and
    ``fact_daily_economy`` under ``out_dir``; each is replaced whole.
    """
    t = ProductTables(spark, tables_dir, fmt)
    paths = write_tables({"fact_daily_economy": t.daily}, out_dir)
    daily = spark.read.parquet(paths["fact_daily_economy"])
    write_tables({"dim_item": dim_item(t.balance), "dim_player": t.dim_player, "dim_date": dim_date(daily)}, out_dir)
    return daily


def product_csv_exchange(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Publish the product marts as CSV under ``out_dir``, and describe each column as read back from the files.

    Each mart is replaced whole.  The calendar is made from the daily table as
    read back.
    """
    t = ProductTables(spark, tables_dir)

    def exchanged(name: str, mart: DataFrame) -> DataFrame:
        return read_csv(spark, write_tables({name: mart}, out_dir, "csv")[name], mart.schema, multi_line=True)

    read = {"fact_daily_economy": exchanged("fact_daily_economy", t.daily)}
    for name, mart in {"dim_item": dim_item(t.balance), "dim_player": t.dim_player, "dim_date": dim_date(read["fact_daily_economy"])}.items():
        read[name] = exchanged(name, mart)
    return union_all([column_totals(name, df) for name, df in read.items()])
