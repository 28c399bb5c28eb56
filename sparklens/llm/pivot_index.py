"""Exact search for the largest inner products, with a pivot-distance index."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import matrix, nearest, one_per_id, usable

#: Vectors of a slice, queries of a block, and vectors of a ring.
SLICE, BLOCK, RING = 16_384, 4_096, 256


class PivotIndex:
    """Vectors keyed by their nearest pivot and their distance to it, cut into rings of like distance.

    Every vector gets one more component, which brings all of them to the same
    length.  The nearest vector of a query is then the one with the largest
    inner product, so the triangle inequality can rule rings out.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, square: float):
        self.square = square
        lift = lambda x: np.sqrt(np.maximum(square - (x * x).sum(axis=1), 0))
        self.pivots = pivots
        products = vectors @ pivots.T + np.outer(lift(vectors), lift(pivots))
        pivot = products.argmax(axis=1)
        distance = np.sqrt(np.maximum(2 * square - 2 * products[np.arange(len(ids)), pivot], 0))
        order = np.lexsort((distance, pivot))
        self.ids, self.vectors, pivot, distance = ids[order], vectors[order], pivot[order], distance[order]
        edges = np.flatnonzero(np.diff(pivot, prepend=-1))
        starts = np.concatenate([np.arange(a, b, RING) for a, b in zip(edges, [*edges[1:], len(ids)])])
        self.rings = list(zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]))
        self.pivot = pivot[starts]
        self.inner, self.outer = distance[starts], distance[[b - 1 for _, b in self.rings]]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of each query's ``k`` best vectors but itself; missing ones have id -1 and score -inf.

        A query opens its rings from the nearest on, and stops when the next one
        is farther away than its k-th best vector.
        """
        norms = (queries * queries).sum(axis=1)
        to_pivot = np.sqrt(np.maximum(norms[:, None] + self.square - 2 * queries @ self.pivots.T, 0))[:, self.pivot]
        bounds = np.maximum(np.maximum(self.inner - to_pivot, to_pivot - self.outer), 0)
        order = np.argsort(bounds, axis=1)
        ids, scores = np.full((len(queries), k), -1, np.int64), np.full((len(queries), k), -np.inf)
        active = np.arange(len(queries))
        for step in range(len(self.rings)):
            ring = order[active, step]
            reach = np.sqrt(np.maximum(norms[active] + self.square - 2 * scores[active, -1], 0))
            open_ = bounds[active, ring] <= reach * (1 + 1e-9) + 1e-6
            active, ring = active[open_], ring[open_]
            for r in np.unique(ring).tolist():
                some, (first, last) = active[ring == r], self.rings[r]
                found = queries[some] @ self.vectors[first:last].T
                names = np.broadcast_to(self.ids[first:last], found.shape)
                found = np.where(names == query_ids[some, None], -np.inf, found)
                names, found = np.concatenate([ids[some], names], axis=1), np.concatenate([scores[some], found], axis=1)
                best = np.lexsort((names, -found))[:, :k]
                ids[some], scores[some] = np.take_along_axis(names, best, 1), np.take_along_axis(found, best, 1)
            if not len(active):
                break
        return ids, scores


def top_products(vectors: DataFrame, is_query: Column, k: int, pivots: int = 32) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has vec_id and vector (whole numbers, whose products must stay
    under 2**53 to be exact); ``is_query`` is a condition on vec_id.  Ties go to
    the smaller vec_id.  Vectors that are null or hold null or non-finite
    components take no part, nor do null ids.  Rows that repeat an id count
    once, see ``one_per_id``.  A shorter vector has zeros at its end.

    Vectors are dealt into slices of bounded size, and each slice has an index
    of its own, so many equal vectors are no burden to one task.  Queries visit
    every slice in bounded blocks.
    """
    rows = one_per_id(vectors.where(usable(F.col("vector"))).select("vec_id", "vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    stats = rows.agg(F.count("*"), F.sum(is_query.cast("long")), F.max(F.size("vector")), F.max(square)).first()
    count, asked, width, largest = (x or 0 for x in stats)
    chosen = matrix([r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()], width)
    slices, blocks = max(1, ceil(count / SLICE)), max(1, ceil(asked / BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    stored = rows.withColumn("slice", place(slices)).withColumn("block", every(blocks))
    queries = rows.where(is_query).withColumn("block", place(blocks)).withColumn("slice", every(slices))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        index = PivotIndex(held["vec_id"].to_numpy(), matrix(held["vector"].tolist(), width), chosen, largest)
        names = asked["vec_id"].to_numpy()
        ids, scores = index.search(names, matrix(asked["vector"].tolist(), width), k)
        some = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(names, some.sum(axis=1)), "vec_id": ids[some], "score": scores[some].astype(np.int64)})

    found = queries.groupBy("slice", "block").cogroup(stored.groupBy("slice", "block")).applyInPandas(search, "query_id long, vec_id long, score long")
    return nearest(found, k)
