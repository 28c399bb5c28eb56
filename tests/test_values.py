"""Jobs against values worked out in plain Python or pandas from the raw tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from sparklens import jobs
from sparklens.operators.profile import column_totals
from sparklens.plans import lifetime
from sparklens.plans import product as P
from sparklens.sources import read_csv, write_tables


@pytest.fixture(scope="module")
def run(spark, sf001):
    """A job's result as pandas, computed once."""
    kept: dict = {}

    def get(name):
        if name not in kept:
            kept[name] = getattr(jobs, name)(spark, sf001).toPandas()
        return kept[name]

    return get


def _raw(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_item_balance_and_its_dimension(run):
    m, out, dim = run("clean_matches"), run("item_balance").set_index("item_name"), run("dim_item").set_index("item_name")
    for item, d in m.groupby("item_equipped"):
        n, p, z = len(d), d.won.mean(), 1.959963984544054
        half = z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
        low, high = ((p + z * z / (2 * n) + s * half) / (1 + z * z / n) for s in (-1, 1))
        row = out.loc[item]
        assert (row.matches, row.wins) == (n, d.won.sum())
        assert (row.pick_rate, row.win_rate, row.ci_low, row.ci_high) == pytest.approx((n / len(m), p, low, high))
        assert row.p_value == pytest.approx(math.erfc(abs(p - 0.5) / math.sqrt(p * (1 - p) / n) / math.sqrt(2)), rel=1e-6)
        verdict = "OVERPOWERED" if low > 0.5 and p >= 0.55 else "UNDERPOWERED" if high < 0.5 and p <= 0.45 else "skewed (sig., small)" if low > 0.5 or high < 0.5 else "balanced"
        assert row.verdict == dim.loc[item].verdict == verdict
        assert dim.loc[item].win_rate_pct == pytest.approx(100 * p, abs=0.00501)


def test_cleaning_audits_count_repeats_and_gaps(run, sf001):
    audit = run("product_cleaning_audit")
    product = dict(zip(audit["rule"], audit[audit.columns[-1]]))
    for name in ("players", "sessions", "matches", "coin_txns", "purchases"):
        assert product[f"dup_{name}"] == _raw(sf001, name).duplicated().sum()
    players = _raw(sf001, "players").drop_duplicates()
    assert product["country_filled"] == players.country.isna().sum()
    assert product["negative_duration"] == (_raw(sf001, "sessions").drop_duplicates().duration_min < 0).sum()
    sales = run("sales_cleaning_audit").set_index("rule")["rows_hit"]
    assert sales["duplicate_calls"] == _raw(sf001, "calls").call_id.duplicated().sum()


def test_early_signal_auc_over_all_pairs(run):
    f = run("early_features")
    out = run("early_signal_auc").set_index("feature")
    for name in out.index:
        yes, no = f[f.is_payer == 1][name].to_numpy(float), f[f.is_payer == 0][name].to_numpy(float)
        wins = (yes[:, None] > no).sum() + 0.5 * (yes[:, None] == no).sum()
        assert out.auc[name] == pytest.approx(wins / len(yes) / len(no), abs=1e-12)


def test_regressions_of_scripts_on_calls(run):
    d = run("hcp_activity_rollup")
    slope, intercept = np.polyfit(d.n_calls, d.total_scripts, 1)
    simple = run("calls_scripts_ols").iloc[0]
    assert (simple.slope, simple.intercept) == pytest.approx((slope, intercept))
    x = np.column_stack([np.ones(len(d)), d.n_calls, d.potential_filled])
    beta = np.linalg.lstsq(x, d.total_scripts.to_numpy(float), rcond=None)[0]
    assert list(run("calls_scripts_ols_controlled").coefficient) == pytest.approx(list(beta))


def test_doctor_dimension_carries_its_parts(run):
    d, rollup = run("dim_hcp").set_index("hcp_id"), run("hcp_activity_rollup").set_index("hcp_id")
    assert d.index.is_unique and (d.hcp_total_scripts == rollup.total_scripts.reindex(d.index)).all()
    names = d.groupby("segment").agg(name=("segment_name", "first"), names=("segment_name", "nunique"), scripts=("hcp_total_scripts", "mean"))
    assert (names.names == 1).all() and len(names) == 4
    assert names.name[names.scripts.idxmax()].startswith("Champions") and names.name[names.scripts.idxmin()].startswith("Low")


def test_survival_of_lifetimes(run):
    players, sessions, out = run("clean_players"), run("clean_sessions"), run("churn_survival")
    last = sessions.session_time.max().date()
    life = sessions.groupby("player_id").day_since_install.max()
    players = players.assign(day=players.player_id.map(life).fillna(0).astype(int))
    players["gone"] = [t.date() + dt.timedelta(days=int(d)) < last - dt.timedelta(days=14) for t, d in zip(players.install_date, players.day)]
    for platform, d in players.groupby("platform"):
        survival, mine = 1.0, out[out.platform == platform].set_index("day")
        assert set(mine.index) == set(d[d.gone].day)
        for day in sorted(mine.index):
            risk, churned = (d.day >= day).sum(), (d.gone & (d.day == day)).sum()
            survival *= 1 - churned / risk
            assert (mine.at_risk[day], mine.churned[day]) == (risk, churned) and mine.survival[day] == pytest.approx(survival, abs=1e-12)


def test_value_curve_per_channel(run):
    players, purchases, out = run("clean_players"), run("clean_purchases"), run("channel_ltv_curve")
    end, day = run("clean_sessions").session_time.max(), pd.Timedelta(days=1)
    players = players.assign(last=(end - players.install_date) // day - 1)
    bought = purchases.merge(players, on="player_id").dropna(subset=["usd_amount", "purchase_time"])
    bought["age"] = (bought.purchase_time - bought.install_date) // day
    bought = bought[(bought.age >= 0) & (bought.age <= bought["last"])]
    for channel, d in players[players["last"] >= 0].groupby("acquisition_channel"):
        mine = out[out.acquisition_channel == channel].sort_values("age_day")
        installs = np.array([(d["last"] >= a).sum() for a in range(int(d["last"].max()) + 1)])
        usd = np.bincount(bought[bought.acquisition_channel == channel].age.astype(int), bought[bought.acquisition_channel == channel].usd_amount, len(installs))
        assert mine.age_day.tolist() == list(range(len(installs))) and (mine.installs == installs).all()
        assert np.allclose(mine.ltv_usd, np.cumsum(usd / installs))


def test_forecast_value_of_held_out_players(run):
    out = run("predicted_ltv")
    assert out.player_id.is_unique and (out.predicted_usd >= 0).all() and out.predicted_usd.nunique() > 1
    spenders = out.actual_usd > 0
    assert out.predicted_usd[spenders].mean() > out.predicted_usd[~spenders].mean()


def test_forecast_value_leaves_out_later_purchases(spark):
    day = dt.datetime(2026, 1, 1)
    players = spark.createDataFrame([(i, day, "Pc", "x") for i in range(20)] + [(99, day + dt.timedelta(days=2), "Pc", "x")], "player_id long, install_date timestamp, platform string, acquisition_channel string")
    sessions = spark.createDataFrame([(0, day + dt.timedelta(days=30))], "player_id long, session_time timestamp")
    bought = spark.createDataFrame([(i, day + dt.timedelta(days=d), 2.0) for i in range(20) for d in (-1, 0, 30)], "player_id long, purchase_time timestamp, usd_amount double")
    features = players.selectExpr("player_id", "player_id % 3 early_sessions", "1.0D early_playmin", "1 early_matches", "platform", "acquisition_channel")
    out = lifetime.predicted_ltv(features, players, sessions, bought).collect()
    assert len(out) == 6 and {r["actual_usd"] for r in out} == {2.0} and all(r["player_id"] < 20 for r in out)


def test_item_control_limits(run):
    m, out = run("clean_matches"), run("item_control_chart").set_index(["item_name", "week"])
    m = m.assign(week=[t.date() - dt.timedelta(days=t.weekday()) for t in m.match_time])
    center = m.groupby("item_equipped").won.mean()
    weekly = m.groupby(["item_equipped", "week"]).won.agg(["size", "sum"])
    assert len(weekly) == len(out)
    for (item, week), d in weekly.iterrows():
        row, p, c = out.loc[(item, week)], d["sum"] / d["size"], center[item]
        reach = 3 * math.sqrt(c * (1 - c) / d["size"])
        assert (row.lower, row.upper) == pytest.approx((max(0, c - reach), min(1, c + reach)))
        assert row.signal == ("above" if p > row.upper else "below" if p < row.lower else "in control")


def test_item_strength_apart_from_skill(spark):
    rows = [(1, "A", 1), (1, "A", 0), (1, "B", 1), (2, "A", 1), (2, "B", 0), (2, "B", 1), (3, "A", 0), (4, "C", 1)]
    out = {r["item_name"]: r for r in P.skill_adjusted_item_balance(spark.createDataFrame(rows, "player_id long, item_equipped string, won int")).collect()}
    assert (out["A"]["matches"], out["A"]["win_rate"], out["A"]["expected_rate"], out["A"]["raw_win_rate"]) == (3, pytest.approx(2 / 3), pytest.approx(2.5 / 3), 0.5)
    assert (out["C"]["matches"], out["C"]["win_rate"], out["C"]["skill_free_lift"], out["C"]["raw_win_rate"]) == (0, None, None, 1.0)


def test_response_to_calls_by_lag(run, sf001):
    doctors = _raw(sf001, "hcps").hcp_id
    months = pd.date_range("2024-01-01", periods=12, freq="MS").date
    grid = lambda d, column, value: d.pivot_table(index="hcp_id", columns=column, values=value, aggfunc="sum").reindex(index=doctors, columns=months).fillna(0).to_numpy(float)
    calls = grid(run("clean_calls").assign(one=1), "call_month", "one")
    scripts = grid(run("clean_prescriptions"), "month", "script_count")
    for r in run("call_response_lag").itertuples():
        x, y = calls[:, : 12 - r.lag_months], scripts[:, r.lag_months :]
        x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
        assert r.n == x.size and r.slope == pytest.approx((x * y).sum() / (x * x).sum())
        assert r.correlation == pytest.approx((x * y).sum() / math.sqrt((x * x).sum() * (y * y).sum()))


def test_valuation_out_of_sample(run):
    monthly, out = run("clean_index_monthly").dropna(subset=["month", "pe10", "real_price"]), run("valuation_backtest").set_index("index_code")
    for code, d in monthly.sort_values("month").groupby("index_code"):
        x, price = d.pe10.to_numpy(), d.real_price.to_numpy()
        y, errors = (price[120:] / price[:-120]) ** 0.1 - 1, []
        for i in range(239, len(y)):
            b, a = np.polyfit(x[: i - 119], y[: i - 119], 1)
            errors.append((y[i] - a - b * x[i], y[i] - y[: i - 119].mean()))
        rmse = np.sqrt(np.mean(np.square(errors), axis=0))
        assert out.forecasts[code] == len(errors) and (out.rmse_valuation[code], out.rmse_mean[code]) == pytest.approx(tuple(rmse))
        assert out.oos_r2[code] == pytest.approx(1 - (rmse[0] / rmse[1]) ** 2)


def test_band_of_the_valuation_slope(run):
    out, forward = run("valuation_bootstrap").iloc[0], run("forward_returns").sort_values("month")
    x, y = forward.cape.to_numpy(), forward.fwd_10y.to_numpy()
    assert out.slope == pytest.approx(np.polyfit(x, y, 1)[0])
    rng, slopes = np.random.default_rng(1), []
    for _ in range(4000):
        at = np.concatenate([np.arange(s, s + 120) for s in rng.integers(0, len(x) - 119, -(-len(x) // 120))])[: len(x)]
        slopes.append(np.cov(x[at], y[at])[0, 1] / x[at].var(ddof=1))
    low, high = np.quantile(slopes, [0.025, 0.975])
    assert abs(out.ci_low - low) < 0.15 * (high - low) and abs(out.ci_high - high) < 0.15 * (high - low)


def test_csv_keeps_awkward_texts(spark, tmp_path):
    texts = ['a,b', '"quoted"', "two\nlines", "cr\r\nlf", "back\\slash\\", "  spaces  ", "NA", "null", "", None, '\\"', "é😀"]
    rows = [(i, t, i % 2 == 0, dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 10, 0, i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, t string, b boolean, d date, at timestamp")
    for _ in range(2):  # written again, it is replaced
        path = write_tables({"awkward": df}, str(tmp_path), "csv")["awkward"]
    back = read_csv(spark, path, df.schema, multi_line=True)
    assert [(r[0], r[1] or None, *r[2:]) for r in back.orderBy("id").collect()] == [(r[0], r[1] or None, *r[2:]) for r in rows]
    totals = {r["column_name"]: (r["rows"], r["missing"], r["total"]) for r in column_totals("awkward", back).collect()}
    assert totals == {"id": (12, 0, 66.0), "t": (12, 2, float(sum(len(t or "") for t in texts))), "b": (12, 0, 6.0), "d": (12, 0, None), "at": (12, 0, None)}


def test_csv_exchange_describes_the_marts(run):
    out = run("product_csv_exchange").set_index(["mart", "column_name"])
    daily, players = run("product_study"), run("dim_player")
    assert out.total["fact_daily_economy", "faucet_coins"] == daily.faucet_coins.sum() and out["rows"]["dim_player", "player_id"] == len(players)
    assert out.total["dim_player", "acquisition_channel"] == players.acquisition_channel.str.len().sum()
