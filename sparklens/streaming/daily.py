"""Incremental daily tables fed by a stream of landed files.

Rows may arrive in any order, late by any amount, and repeated across files.
Copies of a record are identical, so they share a date.  Each micro-batch
therefore lands its rows in a table partitioned by date, and then recomputes
only the days that it touched, from all rows landed for them.  Nothing is kept
in streaming state, however long the history grows.

A batch has partitions of its own in the landed table, and a recomputed day
replaces that day's row of the output.  Both are the same when a batch is
repeated after a failure, and the checkpoint makes a restarted query resume
where it stopped.  Landed files must not change: the source reads each path once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.time import TIMESTAMP_FORMATS, parse_timestamp
from ..sources.schemas import RAW_SCHEMAS

LEDGER_DAILY_SCHEMA = "faucet_coins bigint, sink_coins bigint, net_coins bigint, entries bigint, date date"
ACTIVE_DAILY_SCHEMA = "dau bigint, date date"


def _file_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the parquet files under ``source`` (a folder, or one file) with the table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        # A single landed file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def ledger_rows(raw: DataFrame) -> DataFrame:
    """What the daily coin flow needs of each ledger entry with a valid time."""
    date = F.to_date(parse_timestamp("txn_time", ["yyyy-MM-dd HH:mm:ss"]))
    return raw.select("txn_id", "flow", "amount", date.alias("date")).where(F.col("date").isNotNull())


def ledger_days(rows: DataFrame) -> DataFrame:
    """Daily faucet, sink, net and entries of the coin ledger; an entry counts once however often it was landed."""
    coins = lambda side: F.coalesce(F.sum(F.when(F.col("flow") == side, F.col("amount"))), F.lit(0)).cast("long")
    return rows.dropDuplicates(["date", "txn_id"]).groupBy("date").agg(
        coins("source").alias("faucet_coins"), coins("sink").alias("sink_coins"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("net_coins"), F.count(F.lit(1)).alias("entries"),
    )


def session_rows(raw: DataFrame) -> DataFrame:
    """The player and the date of each session with a valid time."""
    date = F.to_date(parse_timestamp("session_time", TIMESTAMP_FORMATS))
    return raw.select("player_id", date.alias("date")).where(F.col("date").isNotNull())


def session_days(rows: DataFrame) -> DataFrame:
    """Exact distinct players per day."""
    return rows.groupBy("date").agg(F.count_distinct("player_id").alias("dau"))


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df``, replacing exactly the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def run_upserting(rows: DataFrame, totals: Callable[[DataFrame], DataFrame], work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that keeps ``totals`` of all streamed ``rows`` current per ``date``, in ``<work_dir>/table``.

    ``totals`` turns the distinct landed rows of whole days into one row per day.
    A batch opens only the folders of the days it brings rows for, however long
    the history is.  The totals of a month share one file.
    With ``available_now`` the query stops when it has caught up.
    """
    landed, table, schema = f"{work_dir}/landed", f"{work_dir}/table", StructType([*rows.schema.fields, StructField("batch", LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = [r["date"] for r in batch.select("date").distinct().collect()]  # at most one value per calendar day
        if not days:
            return
        # Many days are dealt to the tasks whole, and few days are spread over all tasks.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spread = F.pmod(F.xxhash64(*batch.columns), F.lit(-(-tasks // len(days))))
        _replace(batch.distinct().withColumn("batch", F.lit(batch_id).cast("long")).repartition(tasks, "date", spread), landed, "date", "batch")
        stored = spark.read.schema(schema).option("basePath", landed).parquet(*[f"{landed}/date={day}" for day in days])
        fresh = totals(stored.drop("batch"))
        months = sorted({f"{day:%Y-%m}" for day in days})
        known = read_daily(spark, table, f"{_ddl(fresh)}, month string", [*fresh.columns, "month"]).where(F.col("month").isin(months) & ~F.col("date").isin(days))
        # One row per date of these months, taken to the driver since their files are replaced.
        lines = fresh.withColumn("month", F.date_format("date", "yyyy-MM")).unionByName(known)
        _replace(spark.createDataFrame(lines.collect(), lines.schema).coalesce(1), table, "month")

    writer = rows.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily(spark: SparkSession, out_path: str, schema: str, columns) -> DataFrame:
    """Read an upserted daily table back (empty with the right columns before the first batch)."""
    try:
        df = spark.read.schema(schema).parquet(out_path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*columns)


def ledger_stream_daily_flow(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every ledger file available under ``source`` into the upserted daily table and return it."""
    rows = ledger_rows(_file_stream(spark, source, "coin_txns", max_files_per_trigger))
    run_upserting(rows, ledger_days, work_dir).awaitTermination()
    return read_daily(spark, f"{work_dir}/table", LEDGER_DAILY_SCHEMA, ["date", "faucet_coins", "sink_coins", "net_coins", "entries"])


def session_stream_daily_active(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every session file available under ``source`` into the upserted daily table and return it."""
    rows = session_rows(_file_stream(spark, source, "sessions", max_files_per_trigger))
    run_upserting(rows, session_days, work_dir).awaitTermination()
    return read_daily(spark, f"{work_dir}/table", ACTIVE_DAILY_SCHEMA, ["date", "dau"])
