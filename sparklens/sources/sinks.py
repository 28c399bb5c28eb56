"""Writers and the SQL entry point.

``write_tables`` replaces each output whole: Spark's overwrite mode removes
the previous copy and the job commit publishes the new files only when every
task has succeeded, so a run that stops and is started again leaves exactly
one complete copy of each table, never a mix of old and new rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CSV_FILE_ROWS = 500_000


def write_tables(
    tables: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet"
) -> dict[str, str]:
    """Write each DataFrame to ``<out_dir>/<name>``, replacing what was there.

    CSV output carries a header row, quotes with ``"`` and keeps outer spaces.  A file holds at most
    ``CSV_FILE_ROWS`` rows, since texts with line breaks make one task read a whole file.
    Returns the path written for each table.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True).option("escape", '"').option("quoteAll", True)
            writer = writer.option("maxRecordsPerFile", CSV_FILE_ROWS).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.save(path)
        paths[name] = path
    return paths


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword DataFrame visible under its keyword.

    The DataFrames are bound as named parameters of ``spark.sql``, so nothing
    is copied and no session-wide view is left behind.  Reference a table in
    the query as ``{name}``.
    """
    return spark.sql(query, **tables)
