"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import WorkFolder


def _line_keys(text: Column) -> Column:
    """A hash per line of ``text``, without the white space around it; null for a blank line."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def boilerplate(docs: DataFrame, folder: WorkFolder, host: str = "source", max_ratio: float = 0.01, min_pages: int = 3) -> DataFrame:
    """host and line_keys: the lines found on more than ``max_ratio`` of a host's pages and on ``min_pages`` at least.

    A page counts once however often it was copied, so a text is not taken for
    boilerplate because it was published many times.  A line counts once a page.
    """
    pages = docs.where(F.col(host).isNotNull() & F.col("text").isNotNull())
    pages = pages.select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), F.array_compact(F.array_distinct(_line_keys(F.col("text")))).alias("keys"))
    pages = folder.save(pages.groupBy("host", "page").agg(F.first("keys").alias("keys")), "pages")
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    lines = pages.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages)
    frequent = lines.join(totals, "host").where(F.col("pages") > max_ratio * F.col("total"))
    return folder.save(frequent.groupBy("host").agg(F.collect_list("key").alias("line_keys")), "boilerplate")


def drop_boilerplate(docs: DataFrame, host: str = "source", max_ratio: float = 0.01, min_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and the column lines_dropped.

    Blank lines stay.  A null text stays null, and a text without a host is left
    as it is; both have no line dropped.  A text whose every line is boilerplate
    becomes empty.  Repeated rows and further columns are kept,
    but for an earlier lines_dropped.

    A host's lines over the ratio are at most its mean lines per page divided by
    ``max_ratio``, so they fit in one row each.
    """
    found = boilerplate(docs, WorkFolder(docs.sparkSession, "lines"), host, max_ratio, min_pages)
    found = found.select(F.col("host").alias("__host"), F.col("line_keys").alias("__keys"))
    rows = docs.join(found, F.col(host) == F.col("__host"), "left")
    pairs = F.arrays_zip(F.split("text", "\n").alias("line"), _line_keys(F.col("text")).alias("key"))
    kept = F.filter(pairs, lambda x: x["key"].isNull() | ~F.array_contains("__keys", x["key"]))
    rows = rows.withColumn("__kept", F.when(F.col("__keys").isNotNull() & F.col("text").isNotNull(), F.transform(kept, lambda x: x["line"])))
    dropped = F.when(F.col("__kept").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("__kept"))
    text = F.when(F.col("__kept").isNull(), F.col("text")).otherwise(F.array_join("__kept", "\n"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "lines_dropped"], dropped.alias("lines_dropped"))
