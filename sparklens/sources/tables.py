"""Readers for the raw tables.

Tables are read with their declared schema so that a landed file with an
extra or re-ordered column still yields the columns the jobs expect, and so
that no job pays for schema inference.  Parquet is the default format; CSV
with a header row is supported for tables landed as text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``tables_dir``: ``<dir>/<name>.<fmt>``."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_csv(spark: SparkSession, path: str, schema=None, multi_line: bool = False) -> DataFrame:
    """Read a header CSV.  Blank fields are missing; stray spaces are kept.

    Without a schema the column types are inferred, which costs a pass over
    the file; production jobs pass the declared schema.  With ``multi_line``,
    texts may hold line breaks, and each file is read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    path = table_path(tables_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read several raw tables into a name -> DataFrame dictionary."""
    return {name: read_table(spark, tables_dir, name, fmt) for name in names}
