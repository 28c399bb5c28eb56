"""Declared schemas of the twelve raw tables, as they land.

Times are kept as text on read: parsing them is a cleaning step, because the
landed values mix formats and contain junk.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, B = StringType(), LongType(), DoubleType(), IntegerType(), BooleanType()

RAW_SCHEMAS = {
    "reps": _schema(("rep_id", S), ("rep_name", S), ("region_id", S), ("tenure_years", L), ("email", S)),
    "hcps": _schema(
        ("hcp_id", S), ("hcp_name", S), ("specialty", S), ("region_id", S),
        ("potential_score", D), ("decile", L),
    ),
    "calls": _schema(
        ("call_id", S), ("rep_id", S), ("hcp_id", S), ("call_date", S),
        ("call_type", S), ("duration_min", D),
    ),
    "prescriptions": _schema(
        ("script_id", S), ("hcp_id", S), ("product_id", S), ("month", S), ("script_count", L),
    ),
    "players": _schema(
        ("player_id", L), ("install_date", S), ("platform", S), ("country", S),
        ("acquisition_channel", S),
    ),
    "sessions": _schema(
        ("player_id", L), ("day_since_install", L), ("duration_min", D), ("session_time", S),
    ),
    "matches": _schema(
        ("match_id", L), ("player_id", L), ("match_time", S), ("item_equipped", S),
        ("won", I), ("match_duration_min", L),
    ),
    "coin_txns": _schema(
        ("txn_id", L), ("player_id", L), ("txn_time", S), ("txn_type", S), ("flow", S), ("amount", L),
    ),
    "purchases": _schema(
        ("purchase_id", L), ("player_id", L), ("purchase_time", S), ("item_name", S),
        ("payment_type", S), ("usd_amount", D),
    ),
    "gear": _schema(
        ("item_name", S), ("slot", S), ("base_price_soft", L), ("design_power", L), ("is_premium", B),
    ),
    "index_monthly": _schema(
        ("index_code", S), ("date", S), ("sp500", D), ("dividend", D), ("earnings", D),
        ("consumer_price_index", D), ("long_interest_rate", D), ("real_price", D),
        ("real_dividend", D), ("real_earnings", D), ("pe10", D),
    ),
    "vol_daily": _schema(
        ("index_code", S), ("date", S), ("open", D), ("high", D), ("low", D), ("close", D),
    ),
}

SALES_TABLES = ("reps", "hcps", "calls", "prescriptions")
PRODUCT_TABLES = ("players", "sessions", "matches", "coin_txns", "purchases", "gear")
MARKET_TABLES = ("index_monthly", "vol_daily")
RAW_TABLES = SALES_TABLES + PRODUCT_TABLES + MARKET_TABLES
