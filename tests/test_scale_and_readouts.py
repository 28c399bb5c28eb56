"""Hot keys, ties and empty groups, and the laws of the read-out jobs."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens import jobs
from sparklens.operators import ml
from sparklens.operators.clean import impute_group_median
from sparklens.operators.order import roc_auc, running_totals
from sparklens.operators.profile import distinct_rows, duplicate_count
from sparklens.operators.stats import correlation_matrix, ols
from sparklens.plans import product as P


def test_early_matches_of_a_busy_account_and_at_the_limit(spark):
    day0 = dt.datetime(2026, 1, 5, 10, 30)
    players = spark.createDataFrame([(1, day0, "Pc", "x"), (2, day0, "Pc", "x")], "player_id long, install_date timestamp, platform string, acquisition_channel string")
    limit = day0 + dt.timedelta(days=5)
    times = [(1, day0 + dt.timedelta(minutes=17 * i)) for i in range(1000)]
    times += [(2, day0 - dt.timedelta(days=1)), (2, limit - dt.timedelta(microseconds=1)), (2, limit), (2, limit + dt.timedelta(minutes=5)), (2, None)]
    matches = spark.createDataFrame(times, "player_id long, match_time timestamp")
    # The same total from different parts, which plain doubles would tell apart.
    sessions = spark.createDataFrame([(1, 0, 0.1), (1, 0, 0.2), (1, 0, 0.3), (2, 0, 0.6)], "player_id long, day_since_install long, duration_min double")
    purchases = spark.createDataFrame([(1,)], "player_id long")
    out = {r["player_id"]: r for r in P.early_features(players, sessions, matches, purchases, days=4).collect()}
    assert out[1]["early_matches"] == sum(t < limit for p, t in times if p == 1)
    assert out[2]["early_matches"] == 2
    assert out[1]["early_playmin"] == out[2]["early_playmin"]



def test_rows_are_not_shuffled_by_a_key_with_few_values(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).select("id", (F.col("id") % 2).cast("string").alias("kind"), (F.col("id") % 7).cast("double").alias("x"))
        filled = impute_group_median(rows.withColumn("x", F.when(F.col("id") % 5 > 0, F.col("x"))), "x", ["kind"])
        joins = re.findall(r"Join.*?\n", filled._jdf.queryExecution().executedPlan().toString())
        assert joins and all("__salt" in j or "__bucket" in j for j in joins if "kind" in j)
        auc = roc_auc(rows.withColumn("y", F.col("id") % 3 == 0).withColumn("y", F.col("y").cast("int")), "y", "x", by=["kind"])
        joins = re.findall(r"Join.*?\n", auc._jdf.queryExecution().executedPlan().toString())
        assert joins and all("__salt" in j or "__bucket" in j for j in joins if "kind" in j)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("buckets", [2, 7, 300])
def test_running_totals_do_not_depend_on_the_ranges(spark, buckets):
    rows = spark.range(200).select((F.col("id") * 37 % 101).alias("k"), F.col("id"), (F.col("id") % 2).alias("g"))
    got = running_totals(rows, "k", {"total": "id"}, by=["g"], tiebreak=["id"], buckets=buckets).collect()
    plain = sorted(((i * 37 % 101, i) for i in range(200)))
    for r in got:
        assert r["total"] == sum(i for k, i in plain if i % 2 == r["g"] and (k, i) <= (r["k"], r["id"]))


def test_an_empty_segment_starts_again(spark):
    points = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 0, 1, 1, 10, 11, 50, 51])], "id long, x double")
    fits = ml._lloyd_all(points, ["x"], {0: [[0.0], [0.5], [1e6], [2e6]]})
    labels = points.select(ml.nearest_centre(["x"], fits[0][0])[0].alias("s")).distinct().count()
    assert labels == 4


def test_slowly_moving_centres_reach_their_fixed_point(spark):
    xs = np.cumsum(np.linspace(1, 3, 400))
    points = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "id long, x double").coalesce(1)
    centres, _ = ml._lloyd_all(points, ["x"], {0: [[0.0], [1.5]]})[0]
    near = np.abs(xs[:, None] - np.array(centres).T).argmin(axis=1)
    assert [c[0] for c in centres] == pytest.approx([xs[near == k].mean() for k in (0, 1)])


def test_a_group_without_complete_rows_keeps_its_pairs(spark):
    rows = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None), ("b", 1.0, 2.0), ("b", 2.0, 1.0)], "g string, x double, y double")
    out = correlation_matrix(rows, ["x", "y"], ["g"]).collect()
    assert sorted((r["g"], r["n"], r["r"]) for r in out if r["g"] == "a") == [("a", 0, None)] * 4
    assert {round(r["r"]) for r in out if r["g"] == "b"} == {1, -1}


def test_regression_on_columns_of_very_different_units(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=200) * 1e-6, rng.normal(size=200) * 1e6
    rows = spark.createDataFrame([(float(x), float(y), float(3e6 * x + 2e-6 * y)) for x, y in zip(a, b)], "a double, b double, y double")
    _, tidy = ols(rows, "y", ["a", "b"])
    assert {r["term"]: r["coefficient"] for r in tidy.collect() if r["term"] != "const"} == pytest.approx({"a": 3e6, "b": 2e-6})


def test_read_out_laws(spark, sf001):
    run = lambda name: getattr(jobs, name)(spark, sf001).toPandas()
    p = run("sales_by_product").set_index("product_id")
    assert p.drop("ALL").total_scripts.sum() == p.total_scripts["ALL"] and p.share["ALL"] == 1
    share = run("rep_call_share")
    assert share.n_calls.sum() == jobs.clean_calls(spark, sf001).count() and ((share.primary_share == 1) == (share.reps_calling == 1)).all()
    calls = run("call_territory_matrix")
    assert calls.calls.sum() == share.n_calls.sum() and np.allclose(calls.groupby("rep_region", dropna=False).share_of_rep_region.sum(), 1)
    items, whole = run("item_balance_by_platform"), run("item_balance").set_index("item_name")
    assert (items.groupby("item_name").matches.sum() == whole.matches.sort_index()).all()
    days = run("player_activity_readout").set_index("period")
    assert days.peak_dau["ALL"] == days.drop("ALL").peak_dau.max() == run("daily_active_users").dau.max()
    flow, total = run("coin_flow_by_player_age"), run("currency_flow_balance").iloc[0]
    assert flow.net_coins.sum() == total[[c for c in total.index if "net" in c][0]]


def test_cohort_retention_by_hand(spark, sf001):
    t = P.ProductTables(spark, sf001)
    players, sessions = t.players.select("player_id", "install_date").toPandas(), t.sessions.toPandas()
    last = sessions.session_time.max().date()
    seen = set(zip(sessions.player_id, sessions.day_since_install))
    want: dict = {}
    for player, at in zip(players.player_id, players.install_date):
        date = at.date()
        for day in range(31):
            if date + dt.timedelta(days=day) <= last:
                cell = want.setdefault((date - dt.timedelta(days=date.weekday()), day), [0, 0])
                cell[0] += 1
                cell[1] += (player, day) in seen
    got = {(r["cohort_week"], r["day"]): [r["eligible"], r["active"]] for r in jobs.cohort_retention(spark, sf001).collect()}
    assert got == want


def test_market_read_outs_by_hand(spark, sf001):
    rows = jobs.clean_index_monthly(spark, sf001).where("month is not null and real_price is not null").orderBy("index_code", "month").toPandas()
    periods = jobs.underwater_periods(spark, sf001).toPandas()
    for code, d in rows.groupby("index_code"):
        below = (d.real_price < d.real_price.cummax()).to_numpy()
        starts = int((below & ~np.concatenate([[False], below[:-1]])).sum())
        mine = periods[periods.index_code == code]
        assert len(mine) == starts and mine.months_under.sum() == below.sum() and (mine.depth < 0).all()
        paid = d[d.real_dividend.notna()]
        growth = ((paid.real_price + paid.real_dividend / 12) / paid.real_price.shift() ).fillna(1).cumprod()
        got = jobs.total_return_index(spark, sf001).where(F.col("index_code") == code).orderBy("month").toPandas()
        assert np.allclose(got.total_index, growth) and (got.drawdown <= 0).all()
    ends = jobs.index_head_tail(spark, sf001).toPandas()
    assert ends.groupby(["index_code", "part"]).size().eq(3).all()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silhouettes_of_more_points_use_more_tasks(spark):
    points = spark.range(400).select("id", (F.col("id") % 37).cast("double").alias("x"), (F.col("id") % 2).cast("int").alias("s"))
    spark.sparkContext.setJobGroup("silhouettes", "silhouettes")
    ml.silhouette(points, "id", ["x"], "s", block_rows=10)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("silhouettes") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) >= 40  # blocks of points


def test_repeats_are_counted_after_equal_rows_meet(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "b", None), (1, "b", None), (None, None, None), (None, None, None), (2, "a", 1.0)]
    df = spark.createDataFrame(rows, "k long, t string, x double")
    found = duplicate_count(df, "k")
    assert found.collect() == [(3, 4)]
    assert duplicate_count(df).collect() == [(3, None)]
    below = _plan(distinct_rows(df, "n")).split("Exchange")  # what comes before rows are dealt out holds none of them back
    assert len(below) == 2 and "Aggregate" not in below[1]


def test_wallet_balance_deals_entries_out_once(spark):
    at = "2024-01-01 {}:00:00".format
    rows = [(1, 7, at("10"), "quest_reward", "source", 5), (1, 7, at("10"), "quest_reward", "source", 5), (2, 7, at("10"), "repair", "sink", -2), (3, 7, at("12"), "repair", "sink", -1), (4, 8, "", "repair", "sink", -1)]
    balance = P.running_wallet_balance(P.clean_coin_hours(spark.createDataFrame(rows, "txn_id long, player_id long, txn_time string, txn_type string, flow string, amount long")))
    # The entries' own exchange stands in both branches and runs once; the other two carry hourly totals.
    assert _plan(balance).count("Exchange hashpartitioning") == 4
    assert sorted((r.txn_id, r.wallet_balance) for r in balance.collect()) == [(1, 5), (2, 3), (3, 2)]
