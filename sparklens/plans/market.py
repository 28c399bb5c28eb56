"""Market study: monthly index series and the daily volatility gauge, per index.

Every series operator is partitioned by ``index_code``, so each index is
one ordered window and the work spreads over indices; nothing orders the
whole table at once.  Placeholder zeros are turned into missing values
before any derivation, and gaps are never padded.
"""

from __future__ import annotations

import math
import zlib
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dist import normal_p_value
from ..functions.numeric import round_half_even, round_half_up, safe_ratio
from ..functions.time import decade_label, parse_date
from ..operators.clean import sentinel_to_null
from ..operators.relational import histogram, latest_valid, top_bottom_by
from ..operators.stats import correlation_matrix, newey_west_slope, ols_simple
from ..sources import read_table, write_tables

# Columns where an exact 0.0 means "not reported"; sp500 is always reported.
SENTINEL_COLUMNS = (
    "dividend", "earnings", "consumer_price_index", "long_interest_rate",
    "real_price", "real_dividend", "real_earnings", "pe10",
)
MEASURES = ("sp500",) + SENTINEL_COLUMNS
KEY = "index_code"
HORIZON = 120  # months in the ten-year forward return
SINCE_YEAR = 1928
CORRELATION_START = "1990-01-01"


def _by_month():
    return Window.partitionBy(KEY).orderBy("month")


def _running():
    return _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def clean_index_monthly(index_monthly: DataFrame) -> DataFrame:
    """Month parsed (null if unparseable); an exact 0.0 becomes null in the eight sentinel columns."""
    d = sentinel_to_null(index_monthly, SENTINEL_COLUMNS, 0.0)
    return d.select(KEY, parse_date("date", ["yyyy-MM-dd"]).alias("month"), "sp500", *SENTINEL_COLUMNS)


def vol_monthly_mean(vol_daily: DataFrame) -> DataFrame:
    """Month-start mean of daily closes per index, one row for every month from first to last (empty -> null)."""
    d = vol_daily.select(KEY, parse_date("date", ["yyyy-MM-dd"]).alias("day"), "close").where(F.col("day").isNotNull())
    monthly = d.groupBy(KEY, F.trunc("day", "month").alias("month")).agg(F.avg("close").alias("vix"))
    span = monthly.groupBy(KEY).agg(F.min("month").alias("__lo"), F.max("month").alias("__hi"))
    spine = span.select(KEY, F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return spine.join(monthly, [KEY, "month"], "left").select(KEY, "month", "vix")


def market_features(monthly: DataFrame, vix: DataFrame) -> DataFrame:
    """Levels aligned with the monthly gauge; monthly returns, 12-month volatility and drawdown."""
    d = monthly.where(F.col("month").isNotNull()).join(vix, [KEY, "month"], "left")
    sp_ret = safe_ratio("sp500", F.lag("sp500").over(_by_month())) - 1
    real_ret = safe_ratio("real_price", F.lag("real_price").over(_by_month())) - 1
    d = d.select(
        KEY, "month", "sp500", "real_price", F.col("pe10").alias("cape"), "vix",
        F.col("long_interest_rate").alias("rate_10y"), sp_ret.alias("sp_ret"), real_ret.alias("real_ret"),
    )
    last12 = _by_month().rowsBetween(-11, 0)
    vol = F.when(F.count("sp_ret").over(last12) == 12, F.stddev_samp("sp_ret").over(last12) * math.sqrt(12))
    peak = F.max("real_price").over(_running())
    return d.select(
        "*", vol.alias("vol_12m"), F.when(F.col("real_price").isNotNull(), F.col("real_price") / peak - 1).alias("drawdown")
    )


def fact_market_monthly(features: DataFrame) -> DataFrame:
    """Dashboard fact: levels to 2 places, rates to 4, with year and decade labels."""
    return features.select(
        KEY, "month",
        round_half_even("sp500", 2).alias("sp500_nominal"), round_half_even("real_price", 2).alias("sp500_real"),
        round_half_even("cape", 2).alias("cape"), round_half_even("vix", 2).alias("vix"),
        round_half_even("rate_10y", 2).alias("rate_10y"),
        round_half_even("sp_ret", 4).alias("sp_return_m"), round_half_even("real_ret", 4).alias("real_return_m"),
        round_half_even("vol_12m", 4).alias("volatility_12m"), round_half_even("drawdown", 4).alias("drawdown"),
        F.year("month").cast("int").alias("year"), decade_label(F.year("month")).alias("decade"),
    )


def dim_year(fact: DataFrame) -> DataFrame:
    """Yearly summary of the rounded fact: mean valuation, gauge and volatility; last valid real price."""
    d = fact.groupBy(KEY, "year").agg(
        F.avg("cape").alias("avg_cape"), F.avg("vix").alias("avg_vix"),
        F.max_by("sp500_real", F.when(F.col("sp500_real").isNotNull(), F.col("month"))).alias("year_end_real"),
        F.avg("volatility_12m").alias("avg_vol"),
    )
    return d.select(KEY, "year", *[round_half_even(c, 2).alias(c) for c in ("avg_cape", "avg_vix", "year_end_real", "avg_vol")])


def risk_snapshot(features: DataFrame) -> DataFrame:
    """Latest valid real price, volatility and drawdown, and the worst drawdown with its month."""
    def last_valid(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("month")))

    return features.groupBy(KEY).agg(
        F.max("month").alias("last_month"),
        F.max(F.when(F.col("real_price").isNotNull(), F.col("month"))).alias("latest_real_month"),
        last_valid("real_price").alias("latest_real_price"),
        last_valid("vol_12m").alias("latest_vol"),
        last_valid("drawdown").alias("latest_drawdown"),
        F.min("drawdown").alias("worst_drawdown"),
        F.min_by("month", F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "month"))).alias("worst_drawdown_month"),
    )


def forward_returns(features: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Annualised real return over the next ``horizon`` valid rows, beside the starting valuation."""
    d = features.where(F.col("cape").isNotNull() & F.col("real_price").isNotNull())
    fwd = F.lead("real_price", horizon).over(_by_month())
    d = d.select(KEY, "month", "cape", "real_price", fwd.alias("fwd_real")).where(F.col("fwd_real").isNotNull())
    return d.withColumn("fwd_10y", F.pow(F.col("fwd_real") / F.col("real_price"), 1.0 / (horizon / 12)) - 1)


def valuation_study(features: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forward return on valuation per index: naive OLS, Newey-West errors and non-overlapping OLS, with forecasts."""
    fr = forward_returns(features, horizon)
    latest = features.groupBy(KEY).agg(F.max_by("cape", F.when(F.col("cape").isNotNull(), F.col("month"))).alias("__cape_now"))
    means = fr.groupBy(KEY).agg(F.avg("fwd_10y").alias("hist_mean"))

    # One fit gives two rows, with classical and with robust errors.
    fit = newey_west_slope(fr, "fwd_10y", "cape", "month", [KEY], lags=horizon)
    errors = {"naive": ("ols_std_error", "ols_p_value"), "newey_west": ("std_error", "p_value")}
    tests = F.array(*[F.struct(F.lit(t).alias("test"), F.col(e).alias("std_error"), F.col(p).alias("p_value")) for t, (e, p) in errors.items()])
    overlapping = fit.select(KEY, "n", "slope", "intercept", "r2", F.inline(tests)).join(means, KEY, "left")

    pos = F.row_number().over(_by_month()) - 1
    sparse = fr.withColumn("__pos", pos).where(F.col("__pos") % horizon == 0)
    non_overlap = ols_simple(sparse, "fwd_10y", "cape", [KEY]).select(
        KEY, F.lit("non_overlapping").alias("test"), "n", "slope", "intercept", "r2", "std_error", "p_value"
    ).join(sparse.groupBy(KEY).agg(F.avg("fwd_10y").alias("hist_mean")), KEY, "left")

    out = overlapping.unionByName(non_overlap).join(latest, KEY, "left")
    out = out.withColumn("r2", F.when(F.col("n") >= 3, F.col("r2")))
    return out.select(
        KEY, "test", "n", "slope", "intercept", "r2", "std_error", "p_value",
        (F.col("intercept") + F.col("slope") * F.col("__cape_now")).alias("forecast"), "hist_mean",
    )


def pooled_valuation_test(forward: DataFrame, lags: int = HORIZON) -> DataFrame:
    """One regression of the forward return on valuation over all indices, each around its own means.

    The error allows for windows that overlap (up to ``lags`` months) and for
    shocks that indices share: scores are added up per month before their
    covariances over time.  Only sums per month, one row each, are put in order.
    """
    index = Window.partitionBy(KEY)
    d = forward.select(KEY, "month", *[(F.col(c) - F.avg(c).over(index)).alias(a) for c, a in (("cape", "x"), ("fwd_10y", "y"))])
    months = d.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy"))
    total = months.agg(F.count(F.lit(1)).alias("months"), *[F.sum(c).alias(c) for c in ("n", "xx", "xy", "yy")]).crossJoin(d.agg(F.count_distinct(KEY).alias("indices")))
    total = total.withColumn("n", F.coalesce("n", F.lit(0)).cast("long")).withColumn("slope", F.when(F.col("n") >= 3, safe_ratio("xy", "xx")))
    scores = months.select("month", "xx", "xy").crossJoin(F.broadcast(total.select("slope", "months")))
    scores = scores.select(F.row_number().over(Window.orderBy("month")).cast("long").alias("place"), (F.col("xy") - F.col("slope") * F.col("xx")).alias("h"))
    # With ``lags`` zeros at the end, squared sums over lags + 1 months hold every pair of months with its weight.
    padding = total.select(F.explode(F.sequence(F.col("months") + 1, F.col("months") + lags)).alias("place"), F.lit(0.0).alias("h"))
    near = F.sum("h").over(Window.orderBy("place").rowsBetween(-lags, 0))
    spread = scores.unionByName(padding).select(near.alias("m")).agg((F.sum(F.col("m") * F.col("m")) / (lags + 1)).alias("spread"))
    error = F.when(F.col("slope").isNotNull(), safe_ratio(F.sqrt("spread"), "xx"))
    d = total.crossJoin(spread).withColumn("std_error", error)
    r2 = F.when(F.col("n") >= 3, safe_ratio(F.col("xy") * F.col("xy"), F.col("xx") * F.col("yy")))
    return d.select("indices", "months", "n", "slope", r2.alias("r2"), "std_error", normal_p_value(safe_ratio("slope", "std_error")).alias("p_value"))


def valuation_backtest(monthly: DataFrame, horizon: int = HORIZON, least: int = 120) -> DataFrame:
    """Out-of-sample error of forecasts from valuation, against those from the mean outcome so far.

    Each month is forecast from the outcomes known by then only, at least ``least`` of them.
    """
    d = monthly.where(F.col("month").isNotNull() & F.col("pe10").isNotNull() & F.col("real_price").isNotNull())
    outcome = F.pow(F.lead("real_price", horizon).over(_by_month()) / F.col("real_price"), 12.0 / horizon) - 1
    d = d.select(KEY, "month", "pe10", outcome.alias("__y"))
    known = _by_month().rowsBetween(Window.unboundedPreceding, -horizon)
    d = d.select(
        "*", F.count("__y").over(known).alias("__n"), F.avg("__y").over(known).alias("__mean"), F.avg("pe10").over(known).alias("__x"),
        F.regr_slope("__y", "pe10").over(known).alias("__slope"), (F.min("pe10").over(known) < F.max("pe10").over(known)).alias("__varied"),
    ).where(F.col("__y").isNotNull() & (F.col("__n") >= least) & F.col("__varied"))
    forecast = F.col("__mean") + F.col("__slope") * (F.col("pe10") - F.col("__x"))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("__y") - guess, 2)))
    d = d.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("forecasts"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        error(forecast).alias("rmse_valuation"), error(F.col("__mean")).alias("rmse_mean"),
    )
    d = monthly.select(KEY).distinct().join(d, KEY, "left").withColumn("forecasts", F.coalesce("forecasts", F.lit(0)).cast("long"))
    return d.withColumn("oos_r2", 1 - F.pow(safe_ratio("rmse_valuation", "rmse_mean"), 2))


def valuation_bootstrap(forward: DataFrame, block: int = HORIZON, resamples: int = 20_000) -> DataFrame:
    """Slope of the forward return on valuation per index, with a 95% band from a moving-block bootstrap.

    Blocks as long as the return's horizon keep the overlap between neighbouring
    months.  A task holds the months of one index.  The draws depend on the
    index code alone, so a repeated run gives the same band.
    """

    def band(key, months):
        months = months.sort_values("month")
        x, y, n = months["cape"].to_numpy(), months["fwd_10y"].to_numpy(), len(months)
        x, y, varied = x - x.mean(), y - y.mean(), n >= 3 and np.ptp(x) > 0
        slope = float(x @ y / (x @ x)) if varied else None
        low = high = None
        if n >= 2 * block and varied:
            sums = np.concatenate([np.zeros((1, 4)), np.cumsum(np.stack([x, y, x * x, x * y], axis=1), axis=0)])
            starts = np.random.default_rng(zlib.crc32(str(key[0]).encode())).integers(0, n - block + 1, (resamples, -(-n // block)))
            lengths = np.full(starts.shape[1], block)
            lengths[-1] = n - block * (len(lengths) - 1)  # the last block is cut to keep n rows
            sx, sy, sxx, sxy = (sums[starts + lengths] - sums[starts]).sum(axis=1).T
            spread = sxx - sx * sx / n
            low, high = np.quantile(((sxy - sx * sy / n)[spread > 0] / spread[spread > 0]), [0.025, 0.975]).tolist()
        return pd.DataFrame({KEY: [key[0]], "n": [n], "slope": [slope], "ci_low": [low], "ci_high": [high]})

    return forward.select(KEY, "month", "cape", "fwd_10y").groupBy(KEY).applyInPandas(band, f"{KEY} string, n long, slope double, ci_low double, ci_high double")


def annual_returns(monthly: DataFrame, since: int = SINCE_YEAR) -> DataFrame:
    """Year-end close against the previous year's, in percent to one place (halves away from zero)."""
    d = monthly.where(F.col("month").isNotNull())
    yearly = d.groupBy(KEY, F.year("month").cast("int").alias("year")).agg(
        F.max_by("sp500", F.when(F.col("sp500").isNotNull(), F.col("month"))).alias("dec_close")
    )
    w = Window.partitionBy(KEY).orderBy("year")
    yearly = yearly.withColumn("prev_close", F.lag("dec_close").over(w))
    # The year filter comes after the lag, so the first kept year is compared with the one before.
    kept = yearly.where((F.col("year") >= since) & F.col("prev_close").isNotNull())
    return kept.select(
        KEY, "year", "dec_close", "prev_close",
        round_half_up((safe_ratio("dec_close", "prev_close") - 1) * 100, 1).alias("pct_return"),
    )


def best_worst_years(annual: DataFrame, k: int = 5) -> DataFrame:
    """Per index, the ``k`` best and ``k`` worst years by rounded return, ties to the earlier year."""
    tb = top_bottom_by(annual, [KEY], "pct_return", k, ["year"], labels=("best", "worst"))
    return tb.select(KEY, "side", F.col("position").cast("int").alias("position"), "year", "pct_return")


def latest_valuation_percentile(features: DataFrame) -> DataFrame:
    """Percent of a series' values strictly below its latest valid value, for valuation and the gauge."""
    long = features.select(
        KEY, "month",
        F.inline(F.array(F.struct(F.lit("cape").alias("series"), F.col("cape").alias("value")),
                         F.struct(F.lit("vix").alias("series"), F.col("vix").alias("value")))),
    ).where(F.col("value").isNotNull())
    latest = long.groupBy(KEY, "series").agg(
        F.max("month").alias("latest_month"), F.max_by("value", "month").alias("latest_value")
    )
    j = long.join(latest, [KEY, "series"])
    d = j.groupBy(KEY, "series", "latest_month", "latest_value").agg(
        (100.0 * F.count_if(F.col("value") < F.col("latest_value")) / F.count(F.lit(1))).alias("percentile")
    )
    return d.withColumn("regime", F.when(F.col("percentile") < 50, F.lit("calm")).otherwise(F.lit("elevated")))


def real_growth_cagr(monthly: DataFrame) -> DataFrame:
    """Compound annual growth of the real price from its first to last valid month, over the index's whole span."""
    ok = F.when(F.col("real_price").isNotNull(), F.col("month"))
    d = monthly.where(F.col("month").isNotNull()).groupBy(KEY).agg(
        F.min_by("real_price", ok).alias("first_real"),
        F.max_by("real_price", ok).alias("last_real"),
        F.datediff(F.max("month"), F.min("month")).cast("long").alias("span_days"),
    )
    growth = F.when(
        (F.col("span_days") != 0) & (F.col("first_real") > 0) & F.col("last_real").isNotNull(),
        F.pow(F.col("last_real") / F.col("first_real"), 365.25 / F.col("span_days")) - 1,
    )
    return d.withColumn("cagr", growth)


def market_correlation_matrix(features: DataFrame, start: str = CORRELATION_START) -> DataFrame:
    """Pearson r of stock returns, rate changes and gauge changes since ``start``, all ordered pairs."""
    d = features.select(
        KEY, "month",
        F.col("sp_ret").alias("stocks"),
        (F.col("rate_10y") - F.lag("rate_10y").over(_by_month())).alias("rates"),
        (safe_ratio("vix", F.lag("vix").over(_by_month())) - 1).alias("vol"),
    )
    since = F.col("month") >= F.lit(start).cast("date")
    d = d.withColumns({c: F.when(since, F.col(c)) for c in ("stocks", "rates", "vol")})  # an index without such months stays
    return correlation_matrix(d, ["stocks", "rates", "vol"], [KEY]).select(KEY, "x", "y", "n", "r")


def index_head_tail(index_monthly: DataFrame, rows: int = 3) -> DataFrame:
    """The first and last months of each raw series, as read, in ascending order within each part."""
    columns = ["sp500", "dividend", "earnings", "consumer_price_index", "long_interest_rate", "real_price", "pe10"]
    by_date = Window.partitionBy(KEY)
    first = index_monthly.withColumn("position", F.row_number().over(by_date.orderBy("date"))).where(F.col("position") <= rows)
    last = index_monthly.withColumn("__back", F.row_number().over(by_date.orderBy(F.desc("date")))).where(F.col("__back") <= rows)
    last = last.withColumn("position", F.row_number().over(by_date.orderBy("date"))).drop("__back")
    both = first.withColumn("part", F.lit("first")).unionByName(last.withColumn("part", F.lit("last")))
    return both.select(KEY, "part", F.col("position").cast("int").alias("position"), "date", *columns)


def total_return_index(monthly: DataFrame) -> DataFrame:
    """Real return with dividends reinvested, its index and drawdown, beside the price-only index."""
    d = monthly.where(F.col("month").isNotNull() & F.col("real_price").isNotNull() & F.col("real_dividend").isNotNull())
    paid = (F.col("real_price") + F.col("real_dividend") / 12) / F.lag("real_price").over(_by_month()) - 1
    d = d.withColumn("total_return", paid).withColumn("price_index", F.col("real_price") / F.first("real_price").over(_running()))
    d = d.withColumn("total_index", F.product(F.coalesce(1 + F.col("total_return"), F.lit(1.0))).over(_running()))
    return d.select(KEY, "month", "total_return", "total_index", "price_index", (F.col("total_index") / F.max("total_index").over(_running()) - 1).alias("drawdown"))


def savings_plan_backtest(total_return: DataFrame, months: int = HORIZON) -> DataFrame:
    """Value of equal monthly investments over ``months`` from every start, per unit paid in, beside one lump sum.

    With ``bought`` as the units of the index that one payment a month has bought
    before each row, the value after k payments is their difference times the index.
    """
    d = total_return.select(KEY, "month", F.col("total_index").alias("value"))
    d = d.withColumn("bought", F.sum(1 / F.col("value")).over(_running()) - 1 / F.col("value"))
    ahead = F.collect_list(F.struct("value", "bought")).over(_by_month().rowsBetween(0, months))
    d = d.select(KEY, "month", "value", "bought", ahead.alias("ahead")).where(F.size("ahead") == months + 1)
    later = F.slice("ahead", 2, months)
    multiple = F.transform(later, lambda row, k: row["value"] * (row["bought"] - F.col("bought")) / (k + 1))
    return d.select(
        KEY, "month", multiple[months - 1].alias("plan_multiple"), (F.col("ahead")[months]["value"] / F.col("value")).alias("lump_multiple"),
        F.array_min(multiple).alias("worst_multiple"),
    )


def underwater_periods(monthly: DataFrame) -> DataFrame:
    """Every unbroken run of months below the earlier real peak: depth, length and recovery."""
    d = monthly.where(F.col("month").isNotNull() & F.col("real_price").isNotNull()).select(KEY, "month", "real_price")
    highest = F.max("real_price").over(_by_month().rowsBetween(Window.unboundedPreceding, -1))
    d = d.select("*", F.coalesce(F.col("real_price") < highest, F.lit(False)).alias("__under"), F.lead("month").over(_by_month()).alias("__next"))
    d = d.withColumn("__peak", F.count_if(~F.col("__under")).over(_running()))  # a run follows its peak
    under, price = F.col("__under"), F.col("real_price")
    runs = d.groupBy(KEY, "__peak").agg(
        F.max(F.when(~under, F.col("month"))).alias("peak_month"), F.max(F.when(~under, price)).alias("peak_price"),
        F.min_by("month", F.when(under, F.struct("real_price", "month"))).alias("trough_month"),
        F.max_by("__next", "month").alias("recovery_month"), F.min(F.when(under, price)).alias("__low"), F.count_if(under).alias("months_under"),
    )
    return runs.where("months_under > 0").select(
        KEY, "peak_month", "peak_price", "trough_month", "recovery_month", (F.col("__low") / F.col("peak_price") - 1).alias("depth"), "months_under"
    )


def market_kpis_by_decade(fact: DataFrame) -> DataFrame:
    """Per index and decade (and 'ALL'): valuation of the latest month, worst drawdown and mean volatility in percent."""
    long = fact.select("*", F.explode(F.array(F.col("decade"), F.lit("ALL"))).alias("__group"))
    d = long.groupBy(KEY, "__group").agg(
        F.max_by("cape", "month").alias("current_cape"),
        (100 * F.min("drawdown")).alias("worst_drawdown_pct"),
        (100 * F.avg("volatility_12m")).alias("mean_vol_pct"),
    )
    return d.select(KEY, F.col("__group").alias("decade"), "current_cape", "worst_drawdown_pct", "mean_vol_pct")


def latest_valid_values(monthly: DataFrame) -> DataFrame:
    """For every index and measure: latest month with a value, that value, and the count of valid months."""
    long = monthly.select(
        KEY, "month", F.inline(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).cast("double").alias("value")) for m in MEASURES]))
    )
    d = latest_valid(long, "month", "value", [KEY, "column_name"])
    return d.withColumnsRenamed({"latest_t": "latest_month", "valid_count": "valid_months"})


def monthly_return_histogram(features: DataFrame, bins: int = 60) -> DataFrame:
    """Months per equal-width bin of the monthly nominal return, per index."""
    return histogram(features, "sp_ret", bins, by=[KEY], count_out="months")


class MarketTables:
    """The raw market tables of one folder and the cleaned series derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark, self.tables_dir, self.fmt = spark, tables_dir, fmt

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, self.fmt)

    @cached_property
    def monthly(self):
        return clean_index_monthly(self.raw("index_monthly"))

    @cached_property
    def vix(self):
        return vol_monthly_mean(self.raw("vol_daily"))

    @cached_property
    def features(self):
        return market_features(self.monthly, self.vix)

    @cached_property
    def fact(self):
        return fact_market_monthly(self.features)


def market_study(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Clean and align the series, derive risk measures, write the market marts, return the yearly summary.

    Writes ``fact_market_monthly`` and ``dim_year`` under ``out_dir``; each is replaced whole.
    """
    t = MarketTables(spark, tables_dir, fmt)
    paths = write_tables({"fact_market_monthly": t.fact}, out_dir)
    fact = spark.read.parquet(paths["fact_market_monthly"])
    paths.update(write_tables({"dim_year": dim_year(fact)}, out_dir))
    return spark.read.parquet(paths["dim_year"])
