"""Sales (field CRM) study: reps, doctors, calls and prescriptions.

Cleaning follows fixed rules in a fixed order; every later table is built
from the cleaned tables.  The doctor-level roll-up (calls received and
scripts written per doctor, zero-filled) is the hub: attribution,
leaderboards, regressions, concentration and segmentation all read it.

All functions take and return DataFrames; :class:`SalesTables` reads the raw
tables once per job and memoises the cleaned plans so a job that needs the
same intermediate twice builds it from one definition.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even, round_half_up, safe_ratio
from ..functions.text import strip_text
from ..functions.time import DATE_FORMATS, floor_time, parse_date
from ..operators import ml
from ..operators.clean import dedupe_by_key, drop_out_of_range, flag_missing, impute_group_median, impute_median, null_out_of_range
from ..operators.common import join_null_safe
from ..operators.order import top_share
from ..operators.profile import cleaning_audit
from ..operators.relational import entity_rollup, histogram, primary_owner, top_bottom
from ..operators.stats import correlation, ols, ols_simple
from ..sources import read_table, run_sql, write_tables

PERIOD_START, PERIOD_END = "2024-01-01", "2024-12-31"
DURATION_BOUNDS = (0, 120)
POTENTIAL_MAX = 100
SCRIPT_COUNT_BOUNDS = (0, 150)
SEGMENT_NAMES = {
    "champions": "Champions (protect)",
    "growth": "High-potential growth (TARGET)",
    "low": "Low priority (maintain)",
    "steady": "Steady mid-tier (nurture)",
}
FEATURES = ("z_total_scripts", "z_potential", "z_scripts_per_call")


# ---------------------------------------------------------------- cleaning


def _call_steps(calls: DataFrame) -> DataFrame:
    """Deduplicated calls with the raw and cleaned forms side by side (for cleaning and its audit)."""
    d = dedupe_by_key(calls, ["call_id"])
    return d.withColumns(
        {
            "__type_clean": strip_text("call_type"),
            "__date": parse_date("call_date", DATE_FORMATS),
        }
    ).withColumn(
        "__in_period",
        F.col("__date").isNull() | F.col("__date").between(F.lit(PERIOD_START).cast("date"), F.lit(PERIOD_END).cast("date")),
    )


def clean_calls(calls: DataFrame) -> DataFrame:
    """One row per call id; stripped type; parsed date inside 2024 (unparsed kept); valid, imputed duration.

    A missing or impossible duration takes the exact median of the call
    type's valid durations over the kept rows.
    """
    lo, hi = DURATION_BOUNDS
    d = _call_steps(calls).where("__in_period").select(
        "call_id",
        "rep_id",
        "hcp_id",
        F.col("__date").alias("call_date"),
        F.col("__type_clean").alias("call_type"),
        F.when(F.col("duration_min").between(lo, hi), F.col("duration_min")).alias("duration_min"),
    )
    d = impute_group_median(d, "duration_min", ["call_type"])
    return d.select(
        "call_id", "rep_id", "hcp_id", "call_date", floor_time("call_date", "month").alias("call_month"), "call_type",
        "duration_min",
    )


def call_rows(calls: DataFrame) -> DataFrame:
    """The rows :func:`clean_calls` keeps, without durations.

    Imputing durations never adds or drops a row, so attribution and counts
    read this lighter plan and skip the median work.
    """
    return _call_steps(calls).where("__in_period").select(
        "call_id", "rep_id", "hcp_id", F.col("__date").alias("call_date"),
        F.trunc("__date", "month").alias("call_month"), F.col("__type_clean").alias("call_type"),
    )


def clean_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """One row per script id; impossible counts dropped (nulls kept); month parsed to a date."""
    lo, hi = SCRIPT_COUNT_BOUNDS
    d = drop_out_of_range(dedupe_by_key(prescriptions, ["script_id"]), "script_count", lo, hi)
    return d.select(
        "script_id", "hcp_id", "product_id", parse_date("month", ["yyyy-MM-dd"]).alias("month"), "script_count"
    )


def clean_hcps(hcps: DataFrame) -> DataFrame:
    """Potential above 100 becomes null; ``potential_filled`` uses the global exact median."""
    d = null_out_of_range(hcps, "potential_score", hi=POTENTIAL_MAX)
    d = impute_median(d, "potential_score", "potential_filled")
    return d.select("hcp_id", "hcp_name", "specialty", "region_id", "potential_score", "potential_filled", "decile")


def dim_rep(reps: DataFrame) -> DataFrame:
    """Reps with ``email_missing``: null, empty or white-space-only email."""
    return flag_missing(reps, "email", "email_missing").select(
        "rep_id", "rep_name", "region_id", "tenure_years", "email_missing"
    )


def sales_cleaning_audit(calls: DataFrame, prescriptions: DataFrame, hcps: DataFrame, reps: DataFrame) -> DataFrame:
    """Rows touched by each sales cleaning rule, in rule order, each counted after the earlier rules."""
    lo, hi = DURATION_BOUNDS
    raw_calls = calls.agg(
        F.count(F.lit(1)).alias("raw"), F.count_distinct("call_id").alias("ids"), F.count_if(F.col("call_id").isNull()).alias("nulls")
    ).select((F.col("raw") - F.col("ids") - F.greatest(F.col("nulls") - 1, F.lit(0))).alias("duplicate_calls"))
    raw_scripts = prescriptions.agg(
        F.count(F.lit(1)).alias("raw"), F.count_distinct("script_id").alias("ids"), F.count_if(F.col("script_id").isNull()).alias("nulls")
    ).select((F.col("raw") - F.col("ids") - F.greatest(F.col("nulls") - 1, F.lit(0))).alias("duplicate_scripts"))
    steps = _call_steps(calls)
    kept_bad = F.col("__in_period") & F.col("duration_min").isNotNull() & ~F.col("duration_min").between(lo, hi)
    call_counts = steps.agg(
        F.count_if(~F.col("call_type").eqNullSafe(F.col("__type_clean"))).alias("call_type_trimmed"),
        F.count_if(F.col("__date").isNull()).alias("call_date_unparsed"),
        F.count_if(~F.col("__in_period")).alias("call_date_out_of_period"),
        F.count_if(kept_bad).alias("duration_impossible"),
        F.count_if(F.col("__in_period") & (F.col("duration_min").isNull() | kept_bad)).alias("duration_imputed"),
    )
    hcp_counts = hcps.agg(
        F.count_if(F.col("potential_score") > POTENTIAL_MAX).alias("potential_impossible"),
        F.count_if(F.col("potential_score").isNull() | (F.col("potential_score") > POTENTIAL_MAX)).alias("potential_filled"),
    )
    slo, shi = SCRIPT_COUNT_BOUNDS
    script_counts = dedupe_by_key(prescriptions, ["script_id"]).agg(
        F.count_if(F.col("script_count").isNotNull() & ~F.col("script_count").between(slo, shi)).alias(
            "script_count_impossible"
        )
    )
    rep_counts = dim_rep(reps).agg(F.count_if("email_missing").alias("email_missing"))
    one = raw_calls.crossJoin(raw_scripts).crossJoin(call_counts).crossJoin(hcp_counts).crossJoin(script_counts).crossJoin(rep_counts)
    rules = [
        "duplicate_calls", "duplicate_scripts", "call_type_trimmed", "call_date_unparsed", "call_date_out_of_period",
        "duration_impossible", "duration_imputed", "potential_impossible", "potential_filled",
        "script_count_impossible", "email_missing",
    ]
    return cleaning_audit(one, [(r, r) for r in rules])


# ------------------------------------------------------------ doctor level


def hcp_activity_rollup(hcps_clean: DataFrame, calls_clean: DataFrame, scripts_clean: DataFrame) -> DataFrame:
    """One row per doctor: calls received (any rep, any date) and scripts written, zero-filled."""
    attributes = [c for c in ("region_id", "potential_filled", "decile") if c in hcps_clean.columns]
    base = hcps_clean.select("hcp_id", *attributes)
    out = entity_rollup(
        base,
        "hcp_id",
        [
            (calls_clean, "hcp_id", {"n_calls": F.count(F.lit(1))}),
            (scripts_clean, "hcp_id", {"total_scripts": F.sum("script_count")}),
        ],
    )
    return out.select(
        "hcp_id", *attributes,
        F.col("n_calls").cast("long").alias("n_calls"), F.col("total_scripts").cast("long").alias("total_scripts"),
    )


def primary_rep(calls_clean: DataFrame) -> DataFrame:
    """Each called doctor's rep with the most calls; ties to the smallest rep id."""
    return primary_owner(calls_clean, "hcp_id", "rep_id", "calls_by_rep")


def rep_leaderboard(primary: DataFrame, rollup: DataFrame, reps: DataFrame) -> DataFrame:
    """Scripts and calls of the doctors credited to each rep, doctors covered, scripts per call.

    ``calls`` counts all calls the credited doctors received, from any rep.
    Reps missing from ``reps`` are dropped; reps credited with no doctor do
    not appear.
    """
    credited = primary.select("hcp_id", "rep_id").join(rollup.select("hcp_id", "n_calls", "total_scripts"), "hcp_id", "left")
    per_rep = credited.groupBy("rep_id").agg(
        F.coalesce(F.sum("total_scripts"), F.lit(0)).cast("long").alias("scripts"),
        F.coalesce(F.sum("n_calls"), F.lit(0)).cast("long").alias("calls"),
        F.count_distinct("hcp_id").alias("hcps_covered"),
    )
    out = per_rep.join(reps.select("rep_id", "rep_name", "region_id", "tenure_years"), "rep_id", "inner")
    return out.select(
        "rep_id", "rep_name", "region_id", "tenure_years", "scripts", "calls", "hcps_covered",
        round_half_even(safe_ratio("scripts", "calls"), 2).alias("scripts_per_call"),
    )


def regional_leaders(leaderboard: DataFrame) -> DataFrame:
    """Every rep tied for the most scripts in its region, with the region's mean scripts per rep.

    The region summary is a partial aggregate (one row per region, null
    region included) joined back, so no task holds a whole region's reps.
    """
    per_region = leaderboard.groupBy("region_id").agg(
        F.max("scripts").alias("__max"), round_half_up(F.avg("scripts"), 0).alias("region_avg_scripts")
    )
    d = join_null_safe(leaderboard.select("region_id", "rep_id", "rep_name", "scripts"), per_region, ["region_id"])
    return d.where(F.col("scripts") == F.col("__max")).select("region_id", "rep_id", "rep_name", "scripts", "region_avg_scripts")


def rep_top_bottom(leaderboard: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best and worst reps by scripts, ties by rep id, numbered from the extreme."""
    tb = top_bottom(leaderboard, "scripts", k, ["rep_id"], labels=("top", "bottom"))
    return tb.select(
        "side", F.col("position").cast("int").alias("position"), "rep_id", "rep_name", "scripts", "scripts_per_call"
    )


def fact_scripts(scripts_clean: DataFrame, hcps: DataFrame, primary: DataFrame) -> DataFrame:
    """Prescription-grain fact with the doctor's region and the doctor's primary rep (null if never called)."""
    d = scripts_clean.join(primary.select("hcp_id", "rep_id"), "hcp_id", "left")
    d = d.join(hcps.select("hcp_id", "region_id"), "hcp_id", "left")
    return d.select(
        "script_id", F.col("month").alias("script_month"), "hcp_id", "rep_id", "product_id", "region_id", "script_count"
    )


def sales_kpis(hcps: DataFrame, calls_clean: DataFrame, facts: DataFrame) -> DataFrame:
    """Scripts, calls, scripts per call and doctors per doctor-region, plus an ``ALL`` row.

    Each measure is aggregated at its own grain before the regions meet.
    """
    docs = hcps.select("hcp_id", "region_id")
    calls_per_hcp = calls_clean.groupBy("hcp_id").agg(F.count(F.lit(1)).alias("__calls"))
    scripts_per_hcp = facts.groupBy("hcp_id").agg(F.sum("script_count").alias("__scripts"))
    per_doc = docs.join(calls_per_hcp, "hcp_id", "left").join(scripts_per_hcp, "hcp_id", "left")
    by_region = per_doc.groupBy("region_id").agg(
        F.coalesce(F.sum("__scripts"), F.lit(0)).cast("long").alias("total_scripts"),
        F.coalesce(F.sum("__calls"), F.lit(0)).cast("long").alias("total_calls"),
        F.count(F.lit(1)).alias("hcp_count"),
    )
    total = (
        facts.agg(F.coalesce(F.sum("script_count"), F.lit(0)).cast("long").alias("total_scripts"))
        .crossJoin(calls_clean.agg(F.count(F.lit(1)).alias("total_calls")))
        .crossJoin(docs.agg(F.count(F.lit(1)).alias("hcp_count")))
        .select(F.lit("ALL").alias("region_id"), "total_scripts", "total_calls", "hcp_count")
    )
    out = by_region.unionByName(total)
    return out.withColumn("scripts_per_call", safe_ratio("total_scripts", "total_calls"))


def monthly_call_volume(calls_clean: DataFrame) -> DataFrame:
    """Calls per (month, stripped call type); rows without a month are left out."""
    return (
        calls_clean.where(F.col("call_month").isNotNull())
        .groupBy("call_month", "call_type")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def monthly_scripts(scripts_clean: DataFrame, hcps: DataFrame) -> DataFrame:
    """Scripts by (month, doctor region, product) for prescriptions of known doctors with a parsed month."""
    d = scripts_clean.where(F.col("month").isNotNull()).join(hcps.select("hcp_id", "region_id"), "hcp_id", "inner")
    return d.groupBy(F.col("month").alias("script_month"), "region_id", "product_id").agg(
        F.sum("script_count").cast("long").alias("scripts")
    )


def sales_by_product(scripts_clean: DataFrame) -> DataFrame:
    """Scripts, share of all scripts and prescribing doctors per product, plus an ``ALL`` row.

    A doctor prescribes a product with at least one script of it.
    """
    per = scripts_clean.groupBy("product_id", "hcp_id").agg(F.sum("script_count").alias("__n"), F.max("script_count").alias("__most"))
    doctor = F.when(F.col("__most") > 0, F.col("hcp_id"))

    def measures(d):
        return d.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_scripts"), F.count_distinct(doctor).alias("prescribers"))

    total = measures(per)
    rows = measures(per.groupBy("product_id")).unionByName(total.withColumn("product_id", F.lit("ALL")))
    return rows.crossJoin(F.broadcast(total.select(F.col("total_scripts").alias("__all")))).select(
        "product_id", "total_scripts", safe_ratio("total_scripts", "__all").alias("share"), "prescribers",
        safe_ratio("total_scripts", "prescribers").alias("scripts_per_prescriber"),
    )


def rep_call_share(primary: DataFrame, calls_clean: DataFrame) -> DataFrame:
    """How exclusive attribution is: the share of each credited doctor's calls made by the primary rep."""
    per = calls_clean.groupBy("hcp_id", "rep_id").agg(F.count(F.lit(1)).alias("__n"))
    per = per.groupBy("hcp_id").agg(F.sum("__n").alias("n_calls"), F.count("rep_id").alias("reps_calling"))
    d = join_null_safe(primary.select("hcp_id", "rep_id", "calls_by_rep"), per, ["hcp_id"])
    return d.select("*", (F.col("calls_by_rep") / F.col("n_calls")).alias("primary_share"))


#: Calls between the regions of reps and doctors, and how much of a rep region's calling each pair holds.
CALL_TERRITORY_SQL = """
SELECT rep_region, hcp_region, calls, reps, doctors,
       calls / sum(calls) OVER (PARTITION BY rep_region) AS share_of_rep_region,
       coalesce(rep_region = hcp_region, false) AS home
FROM (
  SELECT r.region_id AS rep_region, h.region_id AS hcp_region, count(*) AS calls,
         count(DISTINCT c.rep_id) AS reps, count(DISTINCT c.hcp_id) AS doctors
  FROM {clean_calls} c
  LEFT JOIN {dim_rep} r ON c.rep_id = r.rep_id
  LEFT JOIN {clean_hcps} h ON c.hcp_id = h.hcp_id
  GROUP BY r.region_id, h.region_id
)
"""


def call_territory_matrix(tables: SalesTables) -> DataFrame:
    """How much calling happens outside each rep's own region, answered in SQL over the cleaned tables."""
    return run_sql(tables.spark, CALL_TERRITORY_SQL, clean_calls=tables.calls, clean_hcps=tables.hcps, dim_rep=dim_rep(tables.reps))


# ------------------------------------------------------------ statistics


def calls_scripts_correlation(rollup: DataFrame) -> DataFrame:
    """Pearson r of calls received and scripts written over all doctors."""
    return correlation(rollup, "n_calls", "total_scripts")


def calls_scripts_ols(rollup: DataFrame) -> DataFrame:
    """Scripts on calls by least squares: slope, intercept, R², slope standard error and p-value."""
    return ols_simple(rollup, "total_scripts", "n_calls").select(
        "n", "slope", "intercept", "r2", "std_error", "p_value"
    )


def calls_scripts_ols_controlled(rollup: DataFrame) -> DataFrame:
    """Scripts on calls and potential, beside the simple slope over the same rows."""
    used = rollup.where(F.col("potential_filled").isNotNull())
    _, tidy = ols(used, "total_scripts", ["n_calls", "potential_filled"])
    simple = ols_simple(used, "total_scripts", "n_calls").select(F.col("slope").alias("simple_slope"))
    return tidy.crossJoin(F.broadcast(simple)).select(
        "term", "coefficient", "std_error", "t_value", "p_value", "n", "simple_slope"
    )


def script_concentration(rollup: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Share of all scripts written by the top ``fraction`` of doctors."""
    return top_share(rollup, "total_scripts", fraction).select(
        "n", "k", F.col("total").cast("long").alias("total_scripts"), "top_share_pct"
    )


def script_histogram(rollup: DataFrame, bins: int = 40) -> DataFrame:
    """Doctors per equal-width bin of total scripts."""
    return histogram(rollup, "total_scripts", bins, count_out="doctors")


# ------------------------------------------------------------ segments


def standardized_hcp_features(rollup: DataFrame) -> DataFrame:
    """Z-scores (population deviation) of scripts, filled potential and scripts per call."""
    d = rollup.select(
        "hcp_id",
        F.col("total_scripts").cast("double").alias("total_scripts"),
        F.col("potential_filled").cast("double").alias("potential_filled"),
        safe_ratio("total_scripts", "n_calls", 0.0).alias("scripts_per_call"),
    )
    z = ml.standardize(
        d,
        {"total_scripts": "z_total_scripts", "potential_filled": "z_potential", "scripts_per_call": "z_scripts_per_call"},
    )
    return z.select("hcp_id", *FEATURES)


def hcp_segments(features: DataFrame, k: int = 4, starts: int = 10, seed: int = 42) -> DataFrame:
    """k-means segments of the standardised doctors, best of ``starts`` seeded starts, with the WCSS."""
    labels, _ = ml.kmeans_segments(features, "hcp_id", list(FEATURES), k=k, starts=starts, seed=seed)
    return labels.select("hcp_id", F.col("segment").cast("int").alias("segment"), "wcss")


def _segmentations(features: DataFrame, ks, starts: int, seed: int) -> tuple[DataFrame, dict[int, str]]:
    """The standardized doctors with the best segmentation for each k, and the column that holds it."""
    fits = ml.kmeans_sweep(features, "hcp_id", list(FEATURES), list(ks), starts=starts, seed=seed)
    names = {int(k): f"segment_{k}" for k in fits}
    return features.withColumns({names[k]: ml.nearest_centre(list(FEATURES), info["centres"])[0] for k, (_, info) in fits.items()}), names


def silhouette_sweep(features: DataFrame, ks=range(2, 7), starts: int = 10, seed: int = 42) -> DataFrame:
    """Mean Euclidean silhouette of the best segmentation for each k, and the best-separated k (smaller on ties)."""
    labelled, names = _segmentations(features, ks, starts, seed)
    found = ml.silhouettes(labelled, "hcp_id", list(FEATURES), list(names.values()))
    rows = [(k, found[name]) for k, name in names.items()]
    df = features.sparkSession.createDataFrame(rows, "k int, silhouette double")
    best = min((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0]), default=min(rows))[0]
    return df.withColumn("is_best", F.col("k") == F.lit(best))


def silhouette_sweep_bounds(features: DataFrame, ks=range(2, 7), starts: int = 10, seed: int = 42) -> DataFrame:
    """The same for very many doctors: approximate silhouettes, each with limits that hold for certain."""
    labelled, names = _segmentations(features, ks, starts, seed)
    found = ml.silhouette_bounds(labelled, list(FEATURES), list(names.values()))
    return found.select(F.regexp_extract("labelling", r"\d+", 0).cast("int").alias("k"), "silhouette", "low", "high")


def segment_profiles(segments: DataFrame, rollup: DataFrame) -> DataFrame:
    """Size and rounded means per segment, and its name by the fixed precedence of rules."""
    d = segments.join(rollup, "hcp_id").withColumn("__spc", safe_ratio("total_scripts", "n_calls", 0.0))
    prof = d.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_doctors"),
        round_half_even(F.avg("total_scripts"), 1).alias("avg_scripts"),
        round_half_even(F.avg("potential_filled"), 1).alias("avg_potential"),
        round_half_even(F.avg("__spc"), 1).alias("avg_scripts_per_call"),
        round_half_even(F.avg("n_calls"), 1).alias("avg_calls"),
    )
    return name_segments(prof)


def name_segments(prof: DataFrame) -> DataFrame:
    """Name segments from their profile (k rows): later rules overwrite earlier ones, ties to the lowest id."""
    seg = F.col("segment")
    one = prof.agg(
        F.min_by(seg, F.struct(-F.col("avg_scripts"), seg)).alias("__champ"),
        F.min_by(seg, F.struct(F.col("avg_scripts"), seg)).alias("__low"),
    )
    d = prof.crossJoin(F.broadcast(one))
    pot = d.where(seg != F.col("__champ")).agg(
        F.min_by(seg, F.struct(-F.col("avg_potential"), seg)).alias("__growth2")
    )
    top_pot = d.agg(F.min_by(seg, F.struct(-F.col("avg_potential"), seg)).alias("__growth1"))
    d = d.crossJoin(F.broadcast(pot)).crossJoin(F.broadcast(top_pot))
    growth = F.when(F.col("__growth1") == F.col("__champ"), F.col("__growth2")).otherwise(F.col("__growth1"))
    name = (
        F.when(seg == F.col("__low"), F.lit(SEGMENT_NAMES["low"]))
        .when(seg == growth, F.lit(SEGMENT_NAMES["growth"]))
        .when(seg == F.col("__champ"), F.lit(SEGMENT_NAMES["champions"]))
        .otherwise(F.lit(SEGMENT_NAMES["steady"]))
    )
    return d.select(
        F.col("segment").cast("int").alias("segment"), "n_doctors", "avg_scripts", "avg_potential",
        "avg_scripts_per_call", "avg_calls", name.alias("segment_name"),
    )


def dim_hcp(hcps_clean: DataFrame, rollup: DataFrame, segments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Doctor dimension: attributes, rounded filled potential, segment and name, yearly totals."""
    d = rollup.join(hcps_clean.select("hcp_id", "specialty"), "hcp_id", "left")
    d = d.join(segments.select("hcp_id", "segment"), "hcp_id", "left")
    d = d.join(F.broadcast(profiles.select("segment", "segment_name")), "segment", "left")
    return d.select(
        "hcp_id", "specialty", "region_id",
        round_half_even("potential_filled", 1).alias("potential_score"),
        "decile", "segment", "segment_name",
        F.col("total_scripts").alias("hcp_total_scripts"), F.col("n_calls").alias("hcp_total_calls"),
    )


def call_response_lag(hcps: DataFrame, calls: DataFrame, prescriptions: DataFrame, lags: int = 4) -> DataFrame:
    """Extra scripts per extra call, 0 to ``lags - 1`` months after the call, comparing each doctor with itself.

    Counts are whole numbers, so each doctor's spread is summed exactly, times
    the number of its months.
    """
    months = F.sequence(F.lit(PERIOD_START).cast("date"), F.lit(PERIOD_END).cast("date"), F.expr("INTERVAL 1 MONTH"))
    per = calls.groupBy("hcp_id", F.col("call_month").alias("month")).agg(F.count(F.lit(1)).alias("calls"), F.lit(0).cast("long").alias("scripts"))
    per = per.unionByName(prescriptions.groupBy("hcp_id", "month").agg(F.lit(0).cast("long").alias("calls"), F.coalesce(F.sum("script_count"), F.lit(0)).alias("scripts")))
    per = per.where(F.col("month").between(F.lit(PERIOD_START).cast("date"), F.lit(PERIOD_END).cast("date")))
    in_month = lambda c: F.array(*[F.coalesce(F.sum(F.when(F.month("month") == m, F.col(c))), F.lit(0)) for m in range(1, 13)]).alias(c)
    none = F.array_repeat(F.lit(0).cast("long"), 12)
    d = hcps.select("hcp_id").join(per.groupBy("hcp_id").agg(in_month("calls"), in_month("scripts")), "hcp_id", "left")
    d = d.select(F.coalesce("calls", none).alias("calls"), F.coalesce("scripts", none).alias("scripts"))
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda acc, v: acc + v)
    spread = lambda a, b, n: F.coalesce(F.sum(n * total(F.zip_with(a, b, lambda u, v: u * v)) - total(a) * total(b)), F.lit(0))
    aggs, rows = [F.count(F.lit(1)).alias("__doctors")], []
    for lag in range(lags):
        n = 12 - lag
        x, y = F.slice("calls", 1, n), F.slice("scripts", lag + 1, n)
        aggs += [spread(x, x, n).alias(f"__xx{lag}"), spread(x, y, n).alias(f"__xy{lag}"), spread(y, y, n).alias(f"__yy{lag}")]
        xx, xy, yy = (F.col(f"__{s}{lag}").cast("double") for s in ("xx", "xy", "yy"))
        rows.append(F.struct(F.lit(lag).alias("lag_months"), (F.col("__doctors") * n).alias("n"), safe_ratio(xy, xx).alias("slope"), safe_ratio(xy, F.sqrt(xx) * F.sqrt(yy)).alias("correlation")))
    return d.agg(*aggs).select(F.inline(F.array(*rows)))


# ------------------------------------------------------------ job inputs


class SalesTables:
    """The raw sales tables of one folder and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark, self.tables_dir, self.fmt = spark, tables_dir, fmt

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, self.fmt)

    @cached_property
    def calls(self) -> DataFrame:
        return clean_calls(self.raw("calls"))

    @cached_property
    def call_rows(self) -> DataFrame:
        return call_rows(self.raw("calls"))

    @cached_property
    def prescriptions(self) -> DataFrame:
        return clean_prescriptions(self.raw("prescriptions"))

    @cached_property
    def hcps(self) -> DataFrame:
        return clean_hcps(self.raw("hcps"))

    @cached_property
    def reps(self) -> DataFrame:
        return self.raw("reps")

    @cached_property
    def rollup(self) -> DataFrame:
        return hcp_activity_rollup(self.hcps, self.call_rows, self.prescriptions)

    @cached_property
    def activity(self) -> DataFrame:
        """The roll-up without potential, for measures that don't need the doctors' median."""
        return hcp_activity_rollup(self.raw("hcps"), self.call_rows, self.prescriptions)

    @cached_property
    def primary(self) -> DataFrame:
        return primary_rep(self.call_rows)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return rep_leaderboard(self.primary, self.activity, self.reps)

    @cached_property
    def facts(self) -> DataFrame:
        return fact_scripts(self.prescriptions, self.raw("hcps"), self.primary)

    @cached_property
    def features(self) -> DataFrame:
        return standardized_hcp_features(self.rollup)

    @cached_property
    def segments(self) -> DataFrame:
        # The fit runs eagerly; keep its labels so the names and the mart agree.
        return hcp_segments(self.features).persist()

    @cached_property
    def profiles(self) -> DataFrame:
        return segment_profiles(self.segments, self.rollup)


def sales_study(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw CRM tables, clean them, write the sales marts, and return scripts by month, region, product.

    Writes ``dim_rep``, ``dim_hcp``, ``fact_scripts`` and
    ``fact_region_product_monthly`` under ``out_dir``; each is replaced whole.
    """
    t = SalesTables(spark, tables_dir, fmt)
    monthly = monthly_scripts(t.prescriptions, t.hcps)
    marts = {
        "dim_rep": dim_rep(t.reps),
        "dim_hcp": dim_hcp(t.hcps, t.rollup, t.segments, t.profiles),
        "fact_scripts": t.facts,
        "fact_region_product_monthly": monthly,
    }
    paths = write_tables(marts, out_dir)
    return spark.read.parquet(paths["fact_region_product_monthly"])
