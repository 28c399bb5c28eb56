"""Measures by segment and the pooled regression, against the same statement per slice and plain sums."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklens import jobs
from sparklens.plans import check_sql, market
from sparklens.sources import table_path

MEASURES = ["payer_pct", "d1_pct", "d7_pct", "mean_daily_recovery_pct", "revenue_usd", "overpowered_items"]


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_segment_has_the_measures_of_its_own_players(spark, data_root, folder):
    """The statement for the whole game gives a segment's measures when the tables hold only its players."""
    tables_dir = f"{data_root}/{folder}"
    rows = jobs.product_kpis_by_segment(spark, tables_dir).collect()
    con = duckdb.connect()
    for name in ("players", "sessions", "matches", "coin_txns", "purchases"):
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    con.execute(f"CREATE TABLE gear AS SELECT * FROM read_parquet('{table_path(tables_dir, 'gear')}')")
    con.execute("CREATE VIEW players AS SELECT * FROM all_players")
    con.execute(f"CREATE TABLE known AS {check_sql('clean_players')}")
    pairs = con.execute("SELECT platform, acquisition_channel FROM known GROUP BY CUBE (platform, acquisition_channel)").fetchall()
    assert {(r.platform, r.acquisition_channel) for r in rows} == set(pairs) and len(rows) == len(pairs)
    for row in rows:
        slices = [f"{c} = '{row[c]}'" for c in ("platform", "acquisition_channel") if row[c] is not None]
        where = f"WHERE player_id IN (SELECT player_id FROM known WHERE {' AND '.join(slices)})" if slices else ""
        for name in ("players", "sessions", "matches", "coin_txns", "purchases"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM all_{name} {where}")
        expected = con.execute(f"SELECT {', '.join(MEASURES)} FROM ({check_sql('product_kpis')})").fetchone()
        assert all(close(row[m], e) for m, e in zip(MEASURES, expected)), (row, expected)
        assert row.players == con.execute(f"SELECT count(*) FROM known {where}").fetchone()[0]


def plain_test(rows, lags):
    """Slope, r2 and error of the pooled regression by double sums over months."""
    by_index = {}
    for r in rows:
        by_index.setdefault(r.index_code, []).append(r)
    x, y, month = [], [], []
    for some in by_index.values():
        capes, returns = [r.cape for r in some], [r.fwd_10y for r in some]
        x += list(np.array(capes) - np.mean(capes))
        y += list(np.array(returns) - np.mean(returns))
        month += [r.month for r in some]
    x, y = np.array(x), np.array(y)
    slope = x @ y / (x @ x)
    scores = {}
    for m, s in zip(month, x * (y - slope * x)):
        scores[m] = scores.get(m, 0) + s
    h = np.array([scores[m] for m in sorted(scores)])
    spread = h @ h + 2 * sum((1 - lag / (lags + 1)) * (h[lag:] @ h[:-lag]) for lag in range(1, lags + 1) if lag < len(h))
    return slope, (x @ y) ** 2 / (x @ x) / (y @ y), math.sqrt(spread) / (x @ x)


def test_pooled_regression_equals_double_sums(spark, sf0001):
    forward = jobs.forward_returns(spark, sf0001).select("index_code", "month", "cape", "fwd_10y")
    forward = forward.where((F.col("index_code") != forward.agg(F.min("index_code")).first()[0]) | (F.year("month") > 1950)).cache()
    found = market.pooled_valuation_test(forward).first()
    assert np.allclose([found.slope, found.r2, found.std_error], plain_test(forward.collect(), 120), rtol=1e-8)
    assert close(found.p_value, math.erfc(abs(found.slope / found.std_error) / math.sqrt(2)))
    assert (found.indices, found.n) == (forward.select("index_code").distinct().count(), forward.count())


def test_pooled_regression_of_one_index_is_its_own(spark, sf0001):
    features = market.MarketTables(spark, sf0001).features
    one = features.where(F.col("index_code") == features.agg(F.max("index_code")).first()[0])
    alone = market.valuation_study(one).where("test = 'newey_west'").first()
    pooled = market.pooled_valuation_test(market.forward_returns(one)).first()
    assert all(close(pooled[c], alone[c]) for c in ("slope", "std_error", "p_value"))
    empty = market.pooled_valuation_test(market.forward_returns(one.limit(0))).first()
    assert (empty.indices, empty.months, empty.n, empty.slope, empty.std_error) == (0, 0, 0, None, None)
