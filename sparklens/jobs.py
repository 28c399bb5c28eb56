"""One job per published query.

Each job takes a Spark session and the folder holding the raw tables (one
``<name>.parquet`` per table) and returns a DataFrame; nothing is collected.
Jobs that write marts or keep streaming state put them in the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import ml
from .operators import profile as PR
from .plans import journeys as J
from .plans import lifetime as L
from .plans import market as M
from .plans import product as P
from .plans import sales as S
from . import streaming as ST
from .session import output_dir
from .sources import RAW_TABLES, read_table, read_tables, table_path

# ----------------------------------------------------------------- sales


def clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned call log: one row per call, parsed 2024 dates, valid and imputed durations."""
    return S.SalesTables(spark, tables_dir).calls


def clean_prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned prescriptions: one row per script, impossible counts dropped, month parsed."""
    return S.SalesTables(spark, tables_dir).prescriptions


def clean_hcps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned doctors: impossible potentials nulled, filled potential from the global median."""
    return S.SalesTables(spark, tables_dir).hcps


def dim_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep dimension with the missing-email flag."""
    return S.dim_rep(S.SalesTables(spark, tables_dir).reps)


def sales_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows touched by each sales cleaning rule, in order."""
    t = S.SalesTables(spark, tables_dir)
    return S.sales_cleaning_audit(t.raw("calls"), t.raw("prescriptions"), t.raw("hcps"), t.raw("reps"))


def hcp_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls received and scripts written per doctor, zero-filled."""
    return S.SalesTables(spark, tables_dir).rollup


def primary_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each called doctor's most frequent rep."""
    return S.SalesTables(spark, tables_dir).primary


def rep_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scripts and calls credited to each rep through primary-rep attribution."""
    return S.SalesTables(spark, tables_dir).leaderboard


def regional_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top rep(s) by credited scripts in each region with the regional mean."""
    return S.regional_leaders(S.SalesTables(spark, tables_dir).leaderboard)


def fact_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescription-grain fact with doctor region and primary rep."""
    return S.SalesTables(spark, tables_dir).facts


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline sales measures by doctor region and overall."""
    t = S.SalesTables(spark, tables_dir)
    return S.sales_kpis(t.raw("hcps"), t.call_rows, t.facts)


def monthly_call_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per month and call type."""
    return S.monthly_call_volume(S.SalesTables(spark, tables_dir).call_rows)


def rep_top_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best and five worst reps by credited scripts."""
    return S.rep_top_bottom(S.SalesTables(spark, tables_dir).leaderboard)


def calls_scripts_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of calls and scripts over doctors."""
    return S.calls_scripts_correlation(S.SalesTables(spark, tables_dir).activity)


def calls_scripts_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple regression of scripts on calls."""
    return S.calls_scripts_ols(S.SalesTables(spark, tables_dir).activity)


def calls_scripts_ols_controlled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression of scripts on calls controlling for potential."""
    return S.calls_scripts_ols_controlled(S.SalesTables(spark, tables_dir).rollup)


def script_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of scripts written by the top fifth of doctors."""
    return S.script_concentration(S.SalesTables(spark, tables_dir).activity)


def script_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctors per 40 equal-width bins of total scripts."""
    return S.script_histogram(S.SalesTables(spark, tables_dir).activity)


def standardized_hcp_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored doctor features for segmentation."""
    return S.SalesTables(spark, tables_dir).features


def hcp_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means doctor segments, best of ten seeded starts."""
    return S.SalesTables(spark, tables_dir).segments


def silhouette_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette for k = 2..6 and the best k."""
    return S.silhouette_sweep(S.SalesTables(spark, tables_dir).features)


def silhouette_sweep_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate mean silhouette for k = 2..6 with certain limits, in time proportional to the doctors."""
    return S.silhouette_sweep_bounds(S.SalesTables(spark, tables_dir).features)


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named profiles of the four doctor segments."""
    return S.SalesTables(spark, tables_dir).profiles


def dim_hcp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor dimension of the sales mart."""
    t = S.SalesTables(spark, tables_dir)
    return S.dim_hcp(t.hcps, t.rollup, t.segments, t.profiles)


def sales_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end sales study; writes the sales marts and returns scripts by month, region and product."""
    return S.sales_study(spark, tables_dir, output_dir(spark, "sales_study", tables_dir))


# ----------------------------------------------------------------- product


def _product(spark, tables_dir):
    return P.ProductTables(spark, tables_dir)


def clean_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned installs: repeats dropped, platform unified, install time parsed, gaps filled."""
    return _product(spark, tables_dir).players


def clean_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sessions: repeats dropped, times parsed, negative durations nulled."""
    return _product(spark, tables_dir).sessions


def clean_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned matches: repeats dropped, item names unified, time parsed."""
    return _product(spark, tables_dir).matches


def clean_coin_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned coin ledger: repeats dropped, time parsed."""
    return _product(spark, tables_dir).ledger


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned purchases: repeats dropped, bundle names unified, time parsed."""
    return _product(spark, tables_dir).purchases


def product_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows touched by each telemetry cleaning rule."""
    t = _product(spark, tables_dir)
    return P.product_cleaning_audit(*(t.raw(n) for n in ("players", "sessions", "matches", "coin_txns", "purchases", "gear")))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct players per day with the peak day flagged."""
    return P.daily_active_users(_product(spark, tables_dir).sessions)


def currency_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-ledger faucet, sink, net, recovery and regime."""
    return P.currency_flow_balance(_product(spark, tables_dir).ledger)


def wallet_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median per-player net coins and share of growing wallets."""
    return P.wallet_pressure(_product(spark, tables_dir).ledger)


def wallet_pressure_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median per-player net coins for very large ledgers."""
    return P.wallet_pressure_approx(_product(spark, tables_dir).ledger)


def item_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item pick and win rates, Wilson interval, p-value and verdict."""
    return _product(spark, tables_dir).balance


def item_win_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked by win rate."""
    return P.item_win_rank(_product(spark, tables_dir).matches)


def premium_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium against free win rate and the pay-to-win verdict."""
    return P.premium_gap(_product(spark, tables_dir).balance)


def dim_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item dimension of the product mart."""
    return P.dim_item(_product(spark, tables_dir).balance)


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-day retention, days 0..30."""
    t = _product(spark, tables_dir)
    return P.retention_curve(t.players, t.sessions)


def rolling_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of players active on day 1 or later, and on day 7 or later."""
    return P.rolling_retention(_product(spark, tables_dir).dim_player)


def install_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installed, played, returned D1, paid, as percent of installs."""
    t = _product(spark, tables_dir)
    return P.install_funnel(t.players, t.sessions, t.matches, t.purchases)


def early_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early behaviour per player with the payer flag."""
    return _product(spark, tables_dir).features


def player_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted active days per player."""
    return P.player_active_days(_product(spark, tables_dir).sessions)


def payer_cohort_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early behaviour of spenders against non-spenders."""
    return P.payer_cohort_comparison(_product(spark, tables_dir).features)


def monetization_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer rate, revenue, ARPU and ARPPU."""
    t = _product(spark, tables_dir)
    return P.monetization_summary(t.players, t.purchases)


def early_signal_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each early feature for becoming a payer."""
    return P.early_signal_auc(_product(spark, tables_dir).features)


def payer_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out payer probabilities from the class-balanced logistic model."""
    scored, _, _ = P.payer_model(_product(spark, tables_dir).features)
    return scored


def payer_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratio per raw feature unit of the payer model."""
    _, model, names = P.payer_model(_product(spark, tables_dir).features)
    return ml.odds_ratios(model, names)


def payer_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy, base rate, AUC and confusion counts of the payer model."""
    scored, _, _ = P.payer_model(_product(spark, tables_dir).features)
    return P.payer_model_evaluation(scored)


def running_wallet_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running coin balance after every ledger entry."""
    return P.running_wallet_balance(_product(spark, tables_dir).ledger_hours)


def wallet_balance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight largest closing wallets with entry count and peak balance."""
    return P.wallet_balance_summary(_product(spark, tables_dir).ledger_hours)


def dim_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player dimension of the product mart."""
    return _product(spark, tables_dir).dim_player


def product_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline game measures from the product marts."""
    t = _product(spark, tables_dir)
    return P.product_kpis(t.dim_player, t.daily, t.balance)


def session_length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, median, min and max session minutes."""
    return P.session_length_summary(_product(spark, tables_dir).sessions)


def daily_txn_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily coin amounts by transaction type."""
    return P.daily_txn_type_pivot(_product(spark, tables_dir).ledger)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension over the dates of the daily economy table."""
    return P.dim_date(_product(spark, tables_dir).daily)


def player_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players by platform and by channel."""
    return P.player_mix(_product(spark, tables_dir).players)


def product_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end game study; writes the product marts and returns the daily economy table."""
    return P.product_study(spark, tables_dir, output_dir(spark, "product_study", tables_dir))


# ----------------------------------------------------------------- market


def _market(spark, tables_dir):
    return M.MarketTables(spark, tables_dir)


def clean_index_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly index table with parsed months and placeholder zeros as missing."""
    return _market(spark, tables_dir).monthly


def vol_monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility gauge resampled to month-start means."""
    return _market(spark, tables_dir).vix


def market_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly analysis table: aligned levels, returns, volatility, drawdown."""
    return _market(spark, tables_dir).features


def fact_market_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded monthly market fact with year and decade."""
    return _market(spark, tables_dir).fact


def risk_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current risk read-out per index."""
    return M.risk_snapshot(_market(spark, tables_dir).features)


def forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-year forward real return beside the starting valuation."""
    return M.forward_returns(_market(spark, tables_dir).features)


def valuation_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive, Newey-West and non-overlapping valuation regressions with forecasts."""
    return M.valuation_study(_market(spark, tables_dir).features)


def market_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end market study; writes the market marts and returns the yearly summary."""
    return M.market_study(spark, tables_dir, output_dir(spark, "market_study", tables_dir))


def annual_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year nominal returns since 1928."""
    return M.annual_returns(_market(spark, tables_dir).monthly)


def best_worst_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best and five worst years per index."""
    return M.best_worst_years(M.annual_returns(_market(spark, tables_dir).monthly))


def latest_valuation_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile of the latest valuation and gauge in their own history."""
    return M.latest_valuation_percentile(_market(spark, tables_dir).features)


def real_growth_cagr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run compound growth of the real price."""
    return M.real_growth_cagr(_market(spark, tables_dir).monthly)


def market_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of stock returns, rate changes and gauge changes since 1990."""
    return M.market_correlation_matrix(_market(spark, tables_dir).features)


def market_kpis_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard market measures per index and decade."""
    return M.market_kpis_by_decade(_market(spark, tables_dir).fact)


def latest_valid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reported month and value of every measure."""
    return M.latest_valid_values(_market(spark, tables_dir).monthly)


def monthly_return_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-bin histogram of monthly returns per index."""
    return M.monthly_return_histogram(_market(spark, tables_dir).features)


# ----------------------------------------------------------------- streams


def ledger_stream_daily_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily coin flow kept current by a file stream over the ledger, upserted per changed day."""
    source = table_path(tables_dir, "coin_txns")
    return ST.ledger_stream_daily_flow(spark, source, output_dir(spark, "ledger_stream_daily_flow", source))


def session_stream_daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active players kept current by a file stream over sessions, upserted per changed day."""
    source = table_path(tables_dir, "sessions")
    return ST.session_stream_daily_active(spark, source, output_dir(spark, "session_stream_daily_active", source))


# ----------------------------------------------------------------- profiling

# The first column of each raw table is its key, except for sessions, which has none.
_KEYLESS = {"sessions"}
# Inclusive business bounds of the checked numeric columns (None: open).
_BOUNDS = {
    ("calls", "duration_min"): (0, 120),
    ("hcps", "potential_score"): (0, 100),
    ("prescriptions", "script_count"): (0, 150),
    ("sessions", "duration_min"): (0, None),
    ("matches", "won"): (0, 1),
    ("purchases", "usd_amount"): (0, None),
}
_CATEGORIES = [
    ("calls", "call_type"), ("hcps", "specialty"), ("players", "platform"), ("players", "country"),
    ("players", "acquisition_channel"), ("matches", "item_equipped"), ("purchases", "item_name"),
    ("purchases", "payment_type"), ("coin_txns", "txn_type"), ("coin_txns", "flow"),
]


def _raw(spark, tables_dir, names=RAW_TABLES):
    return read_tables(spark, tables_dir, names)


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column names of every raw table."""
    return PR.table_shapes(_raw(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows and repeated first-column keys of every raw table."""
    frames = []
    for name, df in _raw(spark, tables_dir).items():
        key = None if name in _KEYLESS else df.columns[0]
        frames.append(PR.duplicate_count(df, key).select(F.lit(name).alias("table_name"), "*"))
    return PR.union_all(frames)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and blank strings per column of every raw table."""
    return PR.union_all([PR.null_profile(n, df) for n, df in _raw(spark, tables_dir).items()])


def range_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and impossible-value count of the numeric columns with business bounds."""
    raw = _raw(spark, tables_dir, sorted({t for t, _ in _BOUNDS} | {"coin_txns"}))
    frames = []
    for (table, column), (lo, hi) in _BOUNDS.items():
        c = F.col(column)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        frames.append(PR.range_profile(table, raw[table], column, bad))
    amount = F.col("amount")
    wrong_sign = ((F.col("flow") == "source") & (amount < 0)) | ((F.col("flow") == "sink") & (amount > 0))
    frames.append(PR.range_profile("coin_txns", raw["coin_txns"], "amount", wrong_sign))
    return PR.union_all(frames)


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact raw spelling of the categorical columns with its row count."""
    raw = _raw(spark, tables_dir, sorted({t for t, _ in _CATEGORIES}))
    return PR.union_all([PR.distinct_values(t, raw[t], c) for t, c in _CATEGORIES])


# ----------------------------------------------------- further read-outs


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scripts, share and prescribing doctors per product."""
    return S.sales_by_product(S.SalesTables(spark, tables_dir).prescriptions)


def rep_call_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each credited doctor's calls made by the primary rep."""
    t = S.SalesTables(spark, tables_dir)
    return S.rep_call_share(t.primary, t.call_rows)


def call_territory_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls between the regions of reps and doctors, by SQL over the cleaned tables."""
    return S.call_territory_matrix(S.SalesTables(spark, tables_dir))


def item_balance_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gear win rates and verdicts per platform."""
    t = P.ProductTables(spark, tables_dir)
    return P.item_balance_by_platform(t.matches, t.players)


def player_activity_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak daily players per month and overall."""
    return P.player_activity_readout(P.ProductTables(spark, tables_dir).sessions)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-day retention per install week, without players who installed too late to be seen."""
    t = P.ProductTables(spark, tables_dir)
    return P.cohort_retention(t.players, t.sessions)


def coin_flow_by_player_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins minted and drained per week since install."""
    t = P.ProductTables(spark, tables_dir)
    return P.coin_flow_by_player_age(t.ledger, t.players)


def index_head_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last three months of each raw index series."""
    return M.index_head_tail(read_table(spark, tables_dir, "index_monthly"))


def total_return_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real total-return index with dividends reinvested, beside the price index."""
    return M.total_return_index(M.clean_index_monthly(read_table(spark, tables_dir, "index_monthly")))


def underwater_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches below the earlier real peak, with depth and recovery."""
    return M.underwater_periods(M.clean_index_monthly(read_table(spark, tables_dir, "index_monthly")))


def churn_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival curve of player lifetimes per platform, with players who may return as unfinished."""
    t = _product(spark, tables_dir)
    return L.churn_survival(t.players, t.sessions)


def channel_ltv_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value per install by acquisition channel and day of age."""
    t = _product(spark, tables_dir)
    return L.channel_ltv_curve(t.players, t.sessions, t.purchases)


def predicted_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each held-out player's spend in the first 30 days."""
    t = _product(spark, tables_dir)
    return L.predicted_ltv(t.features, t.players, t.sessions, t.purchases)


def item_control_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly win-rate control chart per gear item."""
    return P.item_control_chart(_product(spark, tables_dir).matches)


def skill_adjusted_item_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item win rates against the same players' results with other items."""
    return P.skill_adjusted_item_balance(_product(spark, tables_dir).matches)


def product_csv_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the product marts as CSV for other tools, and describe what reads back."""
    return P.product_csv_exchange(spark, tables_dir, output_dir(spark, "product_csv_exchange", tables_dir))


def call_response_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a doctor's scripts respond to calls, 0 to 3 months later."""
    t = S.SalesTables(spark, tables_dir)
    return S.call_response_lag(t.raw("hcps"), t.call_rows, t.prescriptions)


def valuation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample test of valuation as a forecast of the next decade's return."""
    return M.valuation_backtest(_market(spark, tables_dir).monthly)


def valuation_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence band for the effect of valuation on the next decade's return."""
    return M.valuation_bootstrap(M.forward_returns(_market(spark, tables_dir).features))


def product_kpis_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline game measures for every mix of platform and acquisition channel, with subtotals."""
    t = _product(spark, tables_dir)
    return P.product_kpis_by_segment(t.players, t.sessions, t.matches, t.ledger, t.purchases)


def rolling_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active players for each calendar date."""
    return J.rolling_active_players(_product(spark, tables_dir).sessions)


def wallet_deepest_fall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest fall of each player's wallet from an earlier peak."""
    return J.wallet_deepest_fall(_product(spark, tables_dir).ledger_hours)


def onboarding_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who install, play, return and pay in order, within a week from step to step."""
    t = _product(spark, tables_dir)
    return J.onboarding_sequence(t.players, t.sessions, t.matches, t.purchases)


def item_balance_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gear balance verdicts per item and date that may be read every day."""
    return J.item_balance_monitor(_product(spark, tables_dir).matches)


def pooled_valuation_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One test of valuation as a forecast over all indices at once."""
    return M.pooled_valuation_test(M.forward_returns(_market(spark, tables_dir).features))


def savings_plan_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten years of equal monthly investments against one lump sum, from every start month."""
    return M.savings_plan_backtest(M.total_return_index(_market(spark, tables_dir).monthly))
