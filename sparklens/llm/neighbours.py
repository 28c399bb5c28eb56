"""Approximate nearest neighbours: a graph built by NN-descent, and greedy search in it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .store import WorkFolder
from .vectors import matrix, nearest, one_per_id, usable

#: Nodes whose lists one task holds at a time.
NODES_PER_PART = 500
#: Candidate edges that a task holds before it keeps the best of them and hands these on.
CANDIDATES = 100_000
#: Very long vectors that every query is compared with.
LONGEST = 1024
#: Letters go to rows of about this size.
ROW_BYTES = 4 << 20
EDGE = np.dtype([("node", "<i8"), ("other", "<i8"), ("score", "<f4")])
PACKED = "part int, data binary"
#: Packed rows, and how many of them were not there before.
COUNTED = PACKED + ", changed long"


def _letter(width: int) -> np.dtype:
    """What ``other`` tells ``node`` about itself: its vector, what to multiply it by, and the score that its last neighbour has."""
    return np.dtype([("node", "<i8"), ("other", "<i8"), ("bound", "<f4"), ("length", "<f4"), ("vector", "<f2", (width,))])


def _part(nodes: np.ndarray, parts: int) -> np.ndarray:
    return ((nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts


def _dealt(rows: np.ndarray, parts: int) -> pd.DataFrame:
    """``rows`` by the part of their node, packed into one row for each part."""
    part = _part(rows["node"], parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(edges)).tolist()
    return pd.DataFrame({"part": full, "data": [rows[order[edges[p] : edges[p + 1]]].tobytes() for p in full]})


def _read(packed: pd.DataFrame, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed["data"]), kind)


def _edges(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> np.ndarray:
    out = np.empty(len(node), EDGE)
    out["node"], out["other"], out["score"] = node, other, score
    return out


def _best(edges: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` edges with the highest score of each node, best first, each neighbour once."""
    edges = edges[np.lexsort((-edges["score"], edges["other"], edges["node"]))]
    new = np.ones(len(edges), bool)
    new[1:] = (edges["node"][1:] != edges["node"][:-1]) | (edges["other"][1:] != edges["other"][:-1])
    edges = edges[new]
    edges = edges[np.lexsort((edges["other"], -edges["score"], edges["node"]))]
    first = np.flatnonzero(np.diff(edges["node"], prepend=edges["node"][:1] - 1))
    place = np.arange(len(edges)) - np.repeat(first, np.diff([*first, len(edges)]))
    return edges[place < size]


def _new(edges: np.ndarray, old: np.ndarray) -> int:
    """How many of ``edges`` are not among ``old``."""
    key = lambda e: e["node"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + e["other"].astype(np.uint64)
    return int((~np.isin(key(edges), key(old))).sum())


def _groups(rows: np.ndarray):
    """The rows of each node, given rows in the order of their nodes."""
    first = np.flatnonzero(np.diff(rows["node"], prepend=rows["node"][:1] - 1)).tolist() if len(rows) else []
    return zip(first, [*first[1:], len(rows)])


class Graph:
    """Lists of near neighbours for every node, in packed tables of the work folder."""

    def __init__(self, nodes: DataFrame, count: int, width: int, scale: float, folder: WorkFolder, size: int):
        self.count, self.width, self.size, self.folder = count, width, size, folder
        self.parts, self.scale = max(1, ceil(count / NODES_PER_PART)), scale
        self.vectors = folder.save(self._packed_vectors(nodes), "vectors")

    def _packed_vectors(self, nodes: DataFrame) -> DataFrame:
        """Every node's vector with one more component, which brings all to length one; bound is 1 for queries.

        Vectors longer than ``scale`` are cut to it and keep the rest as their length.
        """
        width, parts, scale, kind = self.width, self.parts, self.scale, _letter(self.width + 1)

        def pack(batches):
            for rows in batches:
                out = np.zeros(len(rows), kind)
                out["node"] = out["other"] = rows["vec_id"]
                out["bound"] = rows["asked"]
                vectors = matrix(rows["vector"].tolist(), width) / scale
                out["length"] = length = np.maximum(np.sqrt((vectors * vectors).sum(axis=1)), 1)
                vectors /= length[:, None]
                out["vector"][:, :width] = vectors
                out["vector"][:, width] = np.sqrt(np.maximum(1 - (vectors * vectors).sum(axis=1), 0))
                yield _dealt(out, parts)

        return nodes.mapInPandas(pack, PACKED)

    def _merge(self, lists: DataFrame | None, found: DataFrame, name: str) -> DataFrame:
        """The best of ``lists`` and ``found``, and how many are not in ``lists``."""
        size = self.size

        def keep(rows: pd.DataFrame) -> pd.DataFrame:
            best, held = np.zeros(0, EDGE), []
            for i, data in enumerate(rows["data"], 1):
                held.append(np.frombuffer(data, EDGE))
                if i == len(rows) or sum(map(len, held)) > CANDIDATES:
                    best, held = _best(np.concatenate([best, *held]), size), []
            return pd.DataFrame({"part": rows["part"].iloc[:1], "data": [best.tobytes()], "changed": [_new(best, _read(rows[rows["old"]], EDGE))]})

        tables = found.withColumn("old", F.lit(False))
        if lists is not None:
            tables = tables.union(lists.select("part", "data", F.lit(True)))
        return self.folder.save(tables.groupBy("part").applyInPandas(keep, COUNTED), name)

    def start(self, trees: int, leaf: int) -> DataFrame:
        """First lists: all pairs within cells of vectors that lean to the same random directions, in several trees."""
        cells = max(1, ceil(self.count / leaf))
        digits = max(1, ceil(np.log(cells) / np.log(64)))
        base = ceil(cells ** (1 / digits))
        kind, parts, size = _letter(self.width + 1), self.parts, self.size
        directions = np.random.default_rng(5).normal(size=(trees, digits, self.width + 1, base)).astype(np.float32)

        def assign(batches):
            for rows in batches:
                for data in rows["data"]:
                    vectors = np.frombuffer(data, kind)
                    for tree in range(trees):
                        cell = np.zeros(len(vectors), np.int64)
                        for d in range(digits):
                            cell = cell * base + (vectors["vector"].astype(np.float32) @ directions[tree, d]).argmax(axis=1)
                        order = np.argsort(cell, kind="stable")
                        found, some = _runs(cell[order])
                        yield pd.DataFrame({"tree": tree, "cell": found, "size": [len(order[x]) for x in some], "data": [vectors[order[x]].tobytes() for x in some]})

        def pairs(rows: pd.DataFrame) -> pd.DataFrame:
            found = np.frombuffer(b"".join(rows["data"]), kind)
            names, vectors, out = found["node"], found["vector"].astype(np.float32), []
            for at in range(0, len(found), 256):
                scores = vectors[at : at + 256] @ vectors.T
                scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
                best = np.argpartition(-scores, min(size, len(found) - 1) - 1, axis=1)[:, : min(size, len(found) - 1)] if len(found) > 1 else np.zeros((1, 0), int)
                out.append(_edges(np.repeat(names[at : at + 256], best.shape[1]), names[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
            return _dealt(np.concatenate(out), parts)

        dealt = self.folder.save(self.vectors.mapInPandas(assign, "tree int, cell long, size long, data binary"), "cells")
        # A cell far over the intended size is cut by the order of its pieces, so that no task gets too much.
        before = F.sum("size").over(Window.partitionBy("tree", "cell").orderBy(F.xxhash64("data")).rowsBetween(Window.unboundedPreceding, -1))
        dealt = dealt.withColumn("cut", F.floor(F.coalesce(before, F.lit(0)) / (2 * leaf)))
        return self._merge(None, dealt.groupBy("tree", "cell", "cut").applyInPandas(pairs, PACKED), "lists-0")

    def letters(self, lists: DataFrame, name: str, itself: bool = False) -> DataFrame:
        """For every node, the vectors of its neighbours in both directions, and its own if ``itself``."""
        parts, size, kind = self.parts, self.size, _letter(self.width + 1)

        def turn(batches):
            for rows in batches:
                edges = _read(rows, EDGE)
                yield _dealt(_edges(edges["other"], edges["node"], edges["score"]), parts).assign(own=False)

        def write(key, lists: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
            own, back = _best(_read(lists[lists["own"]], EDGE), size), _read(lists[~lists["own"]], EDGE)
            known = _read(vectors, kind)
            known = known[np.argsort(known["node"])]
            bound = np.full(len(known), -2, np.float32)
            for a, b in _groups(own):
                if b - a == size:
                    bound[np.searchsorted(known["node"], own["node"][a])] = own["score"][b - 1]
            both = _best(np.concatenate([own, back]), (3 if itself else 2) * size)
            if itself:
                both = np.concatenate([both, _edges(known["node"], known["node"], np.zeros(len(known)))])
            at = np.searchsorted(known["node"], both["node"])
            out = np.empty(len(both), kind)
            out["node"], out["other"], out["bound"], out["length"], out["vector"] = both["other"], both["node"], bound[at], known["length"][at], known["vector"][at]
            return _dealt(out, parts)

        lists = lists.select("part", "data")
        both = lists.withColumn("own", F.lit(True)).union(lists.mapInPandas(turn, PACKED + ", own boolean"))
        sent = both.groupBy("part").cogroup(self.vectors.groupBy("part")).applyInPandas(write, PACKED)

        def order(rows: pd.DataFrame) -> pd.DataFrame:
            found = _read(rows, kind)
            found = found[np.argsort(found["node"], kind="stable")]
            starts = np.array([a for a, _ in _groups(found)], np.int64)
            cuts = [*starts[np.diff(starts * found.itemsize // ROW_BYTES, prepend=-1) > 0].tolist(), len(found)]  # a node's letters stay in one row
            return pd.DataFrame({"part": rows["part"].iloc[0], "data": [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

        return self.folder.save(sent.groupBy("part").applyInPandas(order, PACKED), name)

    def descend(self, lists: DataFrame, turn: int) -> DataFrame:
        """One pass of NN-descent: a node's neighbours are introduced to each other, and keep whom they prefer to their last."""
        letters, parts, size, kind = self.letters(lists, f"letters-{turn}"), self.parts, self.size, _letter(self.width + 1)

        def handed(found: list[np.ndarray]) -> pa.RecordBatch:
            rows = _dealt(_best(np.concatenate(found), size), parts)
            return pa.RecordBatch.from_arrays([pa.array(rows["part"], pa.int32()), pa.array(rows["data"], pa.binary())], names=["part", "data"])

        def introduce(batches):
            for rows in batches:
                for data in rows.column("data"):  # read in place: these rows are the largest of all
                    met, out, held = np.frombuffer(data.as_buffer(), kind), [], 0
                    for a, b in _groups(met):
                        names, vectors = met["other"][a:b], met["vector"][a:b].astype(np.float32)
                        scores = vectors @ vectors.T
                        np.fill_diagonal(scores, -np.inf)
                        i, j = np.nonzero(scores > met["bound"][a:b, None])
                        out.append(_edges(names[i], names[j], scores[i, j]))
                        held += len(i)
                        if held > CANDIDATES:
                            yield handed(out)
                            out, held = [], 0
                    if out:
                        yield handed(out)

        merged = self._merge(lists, letters.mapInArrow(introduce, PACKED), f"lists-{turn}")
        self.folder.drop(f"letters-{turn}")
        self.folder.drop(f"lists-{turn - 1}")
        return merged

    def settle(self, lists: DataFrame, settled: float) -> DataFrame:
        """Passes of NN-descent until one changes no more than the share ``settled`` of all list entries."""
        turn, changed = 0, self.count * self.size
        while changed > settled * self.count * self.size:
            turn += 1
            lists = self.descend(lists, turn)
            changed = lists.agg(F.sum("changed")).first()[0]
        return lists

    def search(self, lists: DataFrame, beam: int, k: int) -> DataFrame:
        """node and other: the best nodes found from each query node on, which starts at its own neighbours.

        At the first hop a query visits all of these, and at every other the best
        ``beam`` nodes that it has not been to, and takes their neighbours into its list.  The search ends when a hop
        brings no query a new one among its best ``k``.
        """
        letters, parts, width, kind = self.letters(lists, "letters", itself=True), self.parts, self.width, _letter(self.width + 1)
        keep = 4 * beam
        state = np.dtype([("node", "<i8"), ("other", "<i8"), ("score", "<f4"), ("visited", "?")])

        def ask(key, known: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
            edges, own = _read(known, state), _read(vectors, kind)
            own = own[np.argsort(own["node"])]
            new = edges[~edges["visited"]]
            new = new[np.isin(np.arange(len(new)), [i for a, b in _groups(new) for i in range(a, min(b, a + visits))])]
            out = np.zeros(len(new), kind)
            out["node"], out["other"] = new["other"], new["node"]
            out["vector"] = own["vector"][np.searchsorted(own["node"], new["node"])]
            out["vector"][:, width] = 0  # the query itself is not lifted
            return _dealt(out, parts)

        def answer(key, asked: pd.DataFrame, letters: pd.DataFrame) -> pd.DataFrame:
            asks, met, out = _read(asked, kind), _read(letters, kind), []
            asks = asks[np.argsort(asks["node"], kind="stable")]
            spans = {int(met["node"][a]): (a, b) for a, b in _groups(met)}
            for a, b in _groups(asks):
                first, last = spans[int(asks["node"][a])]
                scores = asks["vector"][a:b].astype(np.float32) @ met["vector"][first:last].astype(np.float32).T * met["length"][first:last]
                out.append(_edges(np.repeat(asks["other"][a:b], last - first), np.tile(met["other"][first:last], b - a), scores.ravel()))
            found = np.concatenate(out) if out else np.zeros(0, EDGE)
            return _dealt(_best(found[found["node"] != found["other"]], keep), parts)

        def join(key, known: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            old = _read(known, state)
            new = _best(np.concatenate([_edges(old["node"], old["other"], old["score"]), _read(found, EDGE)]), keep)
            seen = set()
            for a, b in _groups(old):
                fresh = np.flatnonzero(~old["visited"][a:b])[:visits]
                seen.update(zip(old["node"][a:b][old["visited"][a:b]].tolist(), old["other"][a:b][old["visited"][a:b]].tolist()))
                seen.update(zip(old["node"][a:b][fresh].tolist(), old["other"][a:b][fresh].tolist()))
            return _state(key[0], new, [pair in seen for pair in zip(new["node"].tolist(), new["other"].tolist())], _new(_best(new, k), _best(old, k)))

        def _state(part: int, edges: np.ndarray, visited, changed: int) -> pd.DataFrame:
            out = np.empty(len(edges), state)
            out["node"], out["other"], out["score"], out["visited"] = edges["node"], edges["other"], edges["score"], visited
            return pd.DataFrame({"part": [part], "data": [out.tobytes()], "changed": [changed]})

        def begin(key, lists: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
            edges, own = _read(lists, EDGE).copy(), _read(vectors, kind)
            edges["score"] -= 8  # below all others until the first hop scores them without the added component
            return _state(key[0], edges[np.isin(edges["node"], own["node"][own["bound"] > 0])], False, 1)

        known = self.folder.save(lists.groupBy("part").cogroup(self.vectors.groupBy("part")).applyInPandas(begin, COUNTED), "found-0")
        hop = 0
        while known.agg(F.sum("changed")).first()[0]:
            hop += 1
            visits = beam if hop > 1 else max(beam, self.size)
            asks = known.groupBy("part").cogroup(self.vectors.groupBy("part")).applyInPandas(ask, PACKED)
            found = asks.groupBy("part").cogroup(letters.groupBy("part")).applyInPandas(answer, PACKED)
            known = self.folder.save(known.groupBy("part").cogroup(found.groupBy("part")).applyInPandas(join, COUNTED), f"found-{hop}")
            self.folder.drop(f"found-{hop - 1}")

        def unpack(batches):
            for rows in batches:
                edges = _read(rows, state)
                yield pd.DataFrame({"node": edges["node"], "other": edges["other"]})

        return known.mapInPandas(unpack, "node long, other long")


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, tasks hand packed rows to Python about 8 MB at a time, or one larger row."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 8 << 20)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _runs(values: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[first], [slice(a, b) for a, b in zip(first, [*first[1:], len(values)])]


def _best_of(queries: DataFrame, some: list, width: int, k: int) -> DataFrame:
    """node and other: the ``k`` of ``some`` vectors with the largest products with each query."""
    names, vectors = np.array([r["vec_id"] for r in some]), matrix([r["vector"] for r in some], width)

    def compare(batches):
        for rows in batches:
            best = np.argsort(-(matrix(rows["vector"].tolist(), width) @ vectors.T), axis=1, kind="stable")[:, :k]
            yield pd.DataFrame({"node": np.repeat(rows["vec_id"].to_numpy(), best.shape[1]), "other": names[best].ravel()})

    return queries.select("vec_id", "vector").mapInPandas(compare, "node long, other long")


def approximate_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, size: int = 32, trees: int = 10, leaf: int = 4096, settled: float = 0.001, beam: int = 32) -> DataFrame:
    """query_id, rank, vec_id and score of about the ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has vec_id and vector; ``is_query`` is a condition on vec_id.
    Scores are exact, in double precision, and ties go to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do null ids.  Rows that repeat an id count once, see
    ``one_per_id``.  A shorter vector has zeros at its end.

    Equal vectors are one node of the graph, which stands for their smallest
    ids; larger ones could not be among the ``k`` best.  Vectors over twice the
    median length are lined up by direction, and the LONGEST of them are compared
    with every query, so that they neither hide the others nor get lost.  Nodes have ``size``
    neighbours.  Lists begin with all pairs in cells of about ``leaf`` vectors in
    ``trees`` random divisions and are improved until a pass changes no more than
    the share ``settled`` of them.  Searches go on until a hop improves none.
    """
    folder = WorkFolder(vectors.sparkSession, "neighbours")
    nonzero = F.exists("vector", lambda x: x != 0)
    rows = one_per_id(vectors.where(usable(F.col("vector")) & nonzero).select("vec_id", "vector"))
    rows = folder.save(rows.withColumn("query", is_query), "rows")
    nodes = folder.save(rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.max("query").alias("asked")), "nodes")
    copies = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    named = nodes.select(F.col("vec_id").alias("node"), "vector")
    queries = rows.where("query").select(F.col("vec_id").alias("query_id"), "vector").join(named, "vector").select("query_id", "node")
    square = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    count, width, largest, median = nodes.agg(F.count("*"), F.max(F.size("vector")), F.max(square), F.percentile_approx(square, 0.5)).first()
    pairs = nodes.where("asked").select(F.col("vec_id").alias("node"), F.col("vec_id").alias("other"))
    if count > 1:
        scale = max(min(largest, 4 * median), 1e-300) ** 0.5
        with _small_batches(vectors.sparkSession):
            graph = Graph(nodes, count, width, scale, folder, size)
            lists = graph.settle(graph.start(trees, leaf), settled)
            pairs = pairs.union(graph.search(lists, beam, k + 1))
        long = nodes.where(square > scale * scale * (1 + 1e-9)).orderBy(square.desc(), "vec_id").limit(LONGEST).select("vec_id", "vector").collect()
        if long:
            pairs = pairs.union(_best_of(nodes.where("asked"), long, width, k + 1))
        pairs = pairs.distinct()
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0))), F.lit(0.0), lambda acc, x: acc + x)
    scored = pairs.join(nodes.select(F.col("vec_id").alias("node"), F.col("vector").alias("a")), "node").join(nodes.select(F.col("vec_id").alias("other"), F.col("vector").alias("b")), "other")
    best = nearest(scored.select(F.col("node").alias("query_id"), F.col("other").alias("vec_id"), product.alias("score")), k + 1)
    found = queries.join(best.select(F.col("query_id").alias("node"), F.col("vec_id").alias("other"), "score"), "node")
    copies = copies.select("vec_id", "vector").join(named, "vector").select(F.col("node").alias("other"), "vec_id")
    return nearest(found.join(copies, "other").where("vec_id <> query_id").select("query_id", "vec_id", "score"), k)
