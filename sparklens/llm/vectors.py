"""Columns of vectors made ready for a search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether ``vector`` is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """vec_id and vector, once for each id; of different vectors with one id the smallest stays."""
    return vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest score of each query_id, numbered by rank; the smaller vec_id wins a tie."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(rows, width: int, kind=np.float64) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones have zeros at the end."""
    out = np.zeros((len(rows), width), kind)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out
