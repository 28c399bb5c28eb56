"""Whole jobs over the test tables, checked by the laws their results must satisfy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens import jobs
from sparklens.plans import sales as S


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_segments_are_converged_and_named(spark, tables):
    t = S.SalesTables(spark, tables)
    feats = t.features.toPandas().set_index("hcp_id")
    seg = t.segments.toPandas().set_index("hcp_id")
    x = feats.loc[seg.index, list(S.FEATURES)].to_numpy()
    lab = seg["segment"].to_numpy()
    assert sorted(set(lab)) == [0, 1, 2, 3]
    means = np.array([x[lab == g].mean(axis=0) for g in range(4)])
    d2 = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
    assert np.all(d2[np.arange(len(x)), lab] <= d2.min(axis=1) + 1e-9)
    assert math.isclose(seg["wcss"].iloc[0], d2[np.arange(len(x)), lab].sum(), rel_tol=1e-9)
    prof = t.profiles.toPandas()
    assert prof["n_doctors"].sum() == len(x)
    names = prof.set_index("segment")["segment_name"]
    champ = prof.sort_values(["avg_scripts", "segment"], ascending=[False, True]).iloc[0]["segment"]
    low = prof.sort_values(["avg_scripts", "segment"]).iloc[0]["segment"]
    assert names[low] == "Low priority (maintain)"
    if champ != low:
        assert names[champ] == "Champions (protect)"
    assert (names == "High-potential growth (TARGET)").sum() <= 1


def test_standardized_features_have_unit_variance(spark, tables):
    z = jobs.standardized_hcp_features(spark, tables).toPandas()
    for c in S.FEATURES:
        assert abs(z[c].mean()) < 1e-9
        assert abs(z[c].var(ddof=0) - 1) < 1e-9 or z[c].abs().max() == 0


def test_silhouette_sweep_has_one_best(spark, tables):
    sw = jobs.silhouette_sweep(spark, tables).toPandas()
    assert sorted(sw["k"]) == [2, 3, 4, 5, 6]
    assert sw["is_best"].sum() == 1
    assert sw["silhouette"].between(-1, 1).all()
    best = sw.sort_values(["silhouette", "k"], ascending=[False, True]).iloc[0]
    assert bool(sw.set_index("k").loc[best["k"], "is_best"])


def test_payer_model_quality_and_laws(spark, tables):
    ev = {r["metric"]: r["value"] for r in jobs.payer_model_evaluation(spark, tables).collect()}
    size = ev["tn"] + ev["fp"] + ev["fn"] + ev["tp"]
    assert math.isclose(ev["accuracy"], (ev["tn"] + ev["tp"]) / size)
    feats = jobs.early_features(spark, tables)
    n, payers = feats.count(), feats.where("is_payer = 1").count()
    held_payers = ev["base_rate"] * size
    assert abs(held_payers - 0.3 * payers) <= 1
    assert abs((size - held_payers) - 0.3 * (n - payers)) <= 1
    scored = jobs.payer_model(spark, tables).toPandas()
    yes, no = (scored.probability[scored.is_payer == c].to_numpy() for c in (1, 0))
    pairs = (yes[:, None] > no).sum() + 0.5 * (yes[:, None] == no).sum()
    assert math.isclose(ev["auc"], pairs / len(yes) / len(no), rel_tol=1e-9)
    odds = jobs.payer_odds_ratios(spark, tables).toPandas()
    assert ((odds["odds_ratio"] > 1) == (odds["coefficient"] > 0)).all()
    assert list(odds["rank"]) == sorted(odds["rank"]) or sorted(odds["rank"]) == list(range(1, len(odds) + 1))


def test_approximate_median_rank_error(spark, tables):
    approx = jobs.wallet_pressure_approx(spark, tables).first()
    exact = jobs.wallet_pressure(spark, tables).first()
    assert approx["players"] == exact["players"] and approx["share_positive"] == exact["share_positive"]
    led = jobs.clean_coin_txns(spark, tables).where(F.col("txn_time").isNotNull())
    net = led.groupBy("player_id").agg(F.sum("amount").alias("net")).toPandas()["net"]
    m = approx["approx_median_net"]
    assert m in set(net.astype(float))
    assert (net < m).mean() <= 0.51 and (net > m).mean() <= 0.51


def test_valuation_study_naive_matches_numpy(spark, tables):
    fr = jobs.forward_returns(spark, tables).toPandas().sort_values(["index_code", "month"])
    vs = {(r["index_code"], r["test"]): r for r in jobs.valuation_study(spark, tables).collect()}
    for code, g in fr.groupby("index_code"):
        b, a = np.polyfit(g["cape"], g["fwd_10y"], 1)
        assert math.isclose(vs[(code, "naive")]["slope"], b, rel_tol=1e-8)
        assert math.isclose(vs[(code, "newey_west")]["slope"], b, rel_tol=1e-8)
        sub = g.iloc[::120]
        b2, _ = np.polyfit(sub["cape"], sub["fwd_10y"], 1)
        assert vs[(code, "non_overlapping")]["n"] == len(sub)
        assert math.isclose(vs[(code, "non_overlapping")]["slope"], b2, rel_tol=1e-8)


def test_market_laws(spark, tables):
    mf = jobs.market_features(spark, tables)
    assert mf.where("drawdown > 0").count() == 0
    cm = jobs.market_correlation_matrix(spark, tables).toPandas()
    r = {(row.x, row.y): row.r for row in cm.itertuples()}
    for (x, y), v in r.items():
        assert (v is None and r[(y, x)] is None) or math.isclose(v, r[(y, x)])
    h = jobs.monthly_return_histogram(spark, tables).toPandas()
    assert h.groupby("index_code")["bin"].count().eq(60).all()
    assert h["months"].sum() == mf.where("sp_ret IS NOT NULL").count()


def test_studies_write_their_marts(spark, tables):
    from sparklens.session import output_dir

    for job, marts in [
        ("sales_study", ["dim_rep", "dim_hcp", "fact_scripts", "fact_region_product_monthly"]),
        ("product_study", ["dim_item", "dim_player", "dim_date", "fact_daily_economy"]),
        ("market_study", ["fact_market_monthly", "dim_year"]),
    ]:
        first = getattr(jobs, job)(spark, tables).collect()
        again = getattr(jobs, job)(spark, tables).collect()
        assert sorted(map(tuple, first)) == sorted(map(tuple, again))
        out = output_dir(spark, job, tables)
        for m in marts:
            assert not spark.read.parquet(f"{out}/{m}").isEmpty(), m
    fact = spark.read.parquet(f"{output_dir(spark, 'sales_study', tables)}/fact_scripts")
    assert fact.count() == jobs.clean_prescriptions(spark, tables).count()
