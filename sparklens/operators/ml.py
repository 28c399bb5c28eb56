"""Machine learning as Spark jobs: scaling, k-means, silhouette, encoding, splits, logistic models.

Only coefficients and cluster centres ever reach the driver; every pass over
rows is a distributed job.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .order import rank_within


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-scores ``(x - mean) / population deviation`` for each input -> output name.

    A column with zero deviation (or no value) gives 0 for every row.  The
    means and deviations are one aggregated row, broadcast back.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"__m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"__s_{i}") for i, c in enumerate(columns)],
    )
    d = df.crossJoin(F.broadcast(stats))
    for i, (c, out) in enumerate(columns.items()):
        s = F.col(f"__s_{i}")
        d = d.withColumn(out, F.when(s > 0, (F.col(c) - F.col(f"__m_{i}")) / s).otherwise(F.lit(0.0)))
    return d.drop(*[f"__m_{i}" for i in range(len(columns))], *[f"__s_{i}" for i in range(len(columns))])


def _sq_distances(features: Sequence[str], centres: Sequence[Sequence[float]]) -> list[Column]:
    return [
        sum(((F.col(f) - F.lit(float(c[j]))) ** 2 for j, f in enumerate(features)), F.lit(0.0)) for c in centres
    ]


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, its squared distance); ties go to the lowest index."""
    d = F.array(*_sq_distances(features, centres))
    best = F.array_min(d)
    return (F.array_position(d, best) - 1).cast("int"), best


_MASK64 = (1 << 64) - 1


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays: a fast, well-spread integer hash."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _uniforms(h: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Seeded uniforms in (0, 1] per row from the row's key hash ``h``, one stream per (seed, step)."""
    salt = np.uint64((seed * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03 + 1) & _MASK64)
    x = _mix64(h.astype(np.uint64) ^ salt)
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def _kmeans_pp(points: DataFrame, key: str, features: Sequence[str], starts: dict):
    """k-means++ starting centres for many starts at once, one distributed pass per centre drawn.

    ``starts`` maps a start id to its (k, seed).  The first centre is a
    uniform pick; each next one is drawn with probability proportional to the
    squared distance to the nearest centre so far, as the row with the least
    ``-log(u) / d²`` (weighted sampling by exponential keys).  The draws of a
    seed do not depend on the other starts.  Each task returns only its best
    candidate per start.
    """
    feats = list(features)
    d = len(feats)
    base = points.select(F.xxhash64(F.col(key).cast("string")).alias("__h"), *feats)
    centres = {sid: [] for sid in starts}
    schema = "start int, score double, " + ", ".join(f"c{j} double" for j in range(d))
    for step in range(max(k for k, _ in starts.values())):
        todo = {sid: (k, sd) for sid, (k, sd) in starts.items() if step < k}
        chosen = {sid: np.array(centres[sid], dtype=float).reshape(-1, d) for sid in todo}

        def pick(batches, chosen=chosen, step=step, todo=todo):
            best = {}
            for pdf in batches:
                if pdf.empty:
                    continue
                x = pdf[feats].to_numpy(dtype=float)
                h = pdf["__h"].to_numpy().astype(np.int64).view(np.uint64)
                for sid, (_, sd) in todo.items():
                    u = _uniforms(h, sd, step)
                    if step == 0:
                        score = -np.log(u)
                    else:
                        d2 = ((x[:, None, :] - chosen[sid][None, :, :]) ** 2).sum(axis=2).min(axis=1)
                        with np.errstate(divide="ignore"):
                            score = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                    i = int(np.argmin(score))
                    if np.isfinite(score[i]) and (sid not in best or score[i] < best[sid][0]):
                        best[sid] = (float(score[i]), x[i])
            rows = [(sid, sc, *map(float, v)) for sid, (sc, v) in best.items()]
            yield pd.DataFrame(rows, columns=["start", "score"] + [f"c{j}" for j in range(d)])

        cand = base.mapInPandas(pick, schema)
        got = {
            r["start"]: r["c"]
            for r in cand.groupBy("start").agg(F.min_by(F.array(*[f"c{j}" for j in range(d)]), "score").alias("c")).collect()
        }
        for sid in todo:
            c = got.get(sid)
            if c is None:
                # Fewer distinct points than k: repeat the last centre.
                c = centres[sid][-1]
            centres[sid].append([float(v) for v in c])
    return centres


def _padded(centres: dict, ids: Sequence[int], d: int) -> np.ndarray:
    """Stack per-start centres into one array; missing centres sit at infinity and are never nearest."""
    k = max(len(centres[i]) for i in ids)
    out = np.full((len(ids), k, d), np.inf)
    for n, i in enumerate(ids):
        out[n, : len(centres[i])] = centres[i]
    return out


def _segment_stats(points: DataFrame, features: Sequence[str], centres: dict, prev: dict):
    """One distributed pass: per (start, segment) size, coordinate sums, squared distances, changed points."""
    feats = list(features)
    ids = list(centres)
    d = len(feats)
    cur, old = _padded(centres, ids, d), _padded(prev, ids, d)
    k = cur.shape[1]
    schema = "start int, seg int, n long, ss double, changed long, " + ", ".join(f"s{j} double" for j in range(d))

    def partial(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=float)
            with np.errstate(invalid="ignore"):
                d2 = ((x[:, None, None, :] - cur[None]) ** 2).sum(axis=3)
                was = ((x[:, None, None, :] - old[None]) ** 2).sum(axis=3).argmin(axis=2)
            lab = d2.argmin(axis=2)
            dist = d2.min(axis=2)
            for si in range(len(ids)):
                for g in range(k):
                    m = lab[:, si] == g
                    if not m.any():
                        continue
                    a = acc.setdefault((si, g), [0, 0.0, 0, np.zeros(d)])
                    a[0] += int(m.sum())
                    a[1] += float(dist[m, si].sum())
                    a[2] += int((was[m, si] != g).sum())
                    a[3] += x[m].sum(axis=0)
        rows = [(ids[si], g, a[0], a[1], a[2], *map(float, a[3])) for (si, g), a in acc.items()]
        yield pd.DataFrame(rows, columns=["start", "seg", "n", "ss", "changed"] + [f"s{j}" for j in range(d)])

    agg = points.select(*feats).mapInPandas(partial, schema).groupBy("start", "seg").agg(
        F.sum("n").alias("n"), F.sum("ss").alias("ss"), F.sum("changed").alias("changed"),
        *[F.sum(f"s{j}").alias(f"s{j}") for j in range(d)],
    )
    return agg.collect()


def _lloyd_all(points: DataFrame, features: Sequence[str], centres: dict):
    """Lloyd iterations for many starts at once until each partition is a fixed point.

    Each iteration is one distributed pass (:func:`_segment_stats`).  A segment
    that has lost all its points starts again at the point farthest from its
    centre, unless every point lies on one.  A start is done when no point
    changed segment: its centres are then exactly the means of the partition
    they induce, so the pass's sum of squared distances is that partition's
    within-segment sum of squares.  Returns {start id: (centres, wcss)}.
    """
    d = len(features)
    active = {s: [list(c) for c in cs] for s, cs in centres.items()}
    prev = {s: [list(c) for c in cs] for s, cs in centres.items()}
    first = True
    done = {}
    while active:
        by_start = {s: [] for s in active}
        for r in _segment_stats(points, features, active, prev):
            by_start[r["start"]].append(r)
        for s in list(active):
            rs = by_start[s]
            ss = float(sum(r["ss"] for r in rs))
            empty = sorted(set(range(len(active[s]))) - {r["seg"] for r in rs}) if ss > 0 else []
            if not first and not empty and sum(r["changed"] for r in rs) == 0:
                done[s] = (active.pop(s), ss)
                prev.pop(s)
                continue
            means = [list(c) for c in active[s]]
            for r in rs:
                means[r["seg"]] = [float(r[f"s{j}"]) / r["n"] for j in range(d)]
            if empty:
                means[empty[0]] = _farthest(points, features, active[s])
            prev[s], active[s] = active[s], means
        first = False
    return done


def _farthest(points: DataFrame, features: Sequence[str], centres) -> list[float]:
    """The point with the largest distance to its nearest centre."""
    _, dist = nearest_centre(features, centres)
    return [float(v) for v in points.agg(F.max_by(F.array(*features), F.struct(dist, *features))).first()[0]]


def kmeans_sweep(
    df: DataFrame, key: str, features: Sequence[str], ks: Sequence[int], starts: int = 10, seed: int = 42
) -> dict[int, tuple[DataFrame, dict]]:
    """k-means for several k at once: per k, the least within-segment sum of squares over ``starts`` seeded starts.

    Starts use k-means++ seeding (seeds ``seed .. seed + starts - 1``, the same
    for every k) and run their Lloyd iterations in shared distributed passes.
    Each result is a converged partition: every point is nearest to its own
    segment's mean (ties to the lower segment), and ``wcss`` equals the sum
    recomputed from the labels.  Returns, per k, the labels (``key``,
    features, ``segment``, ``wcss``) and a summary.
    """
    features = list(features)
    points = df.select(key, *[F.col(f).cast("double").alias(f) for f in features]).persist()
    plan = {}
    for k in ks:
        for sd in range(seed, seed + starts):
            plan[len(plan)] = (int(k), sd)
    init = _kmeans_pp(points, key, features, plan)
    fits = _lloyd_all(points, features, init)
    points.unpersist()
    out = {}
    for k in ks:
        ids = [sid for sid, (kk, _) in plan.items() if kk == k]
        best = min(ids, key=lambda sid: (fits[sid][1], plan[sid][1]))
        centres, wcss = fits[best]
        label, _ = nearest_centre(features, centres)
        labels = points.select(key, *features, label.alias("segment"), F.lit(wcss).alias("wcss"))
        out[int(k)] = (labels, {"centres": centres, "wcss": wcss, "seed": plan[best][1]})
    return out


def kmeans_segments(
    df: DataFrame, key: str, features: Sequence[str], k: int = 4, starts: int = 10, seed: int = 42
) -> tuple[DataFrame, dict]:
    """k-means in Euclidean distance: the least within-segment sum of squares over ``starts`` seeded starts.

    See :func:`kmeans_sweep`; this is the single-k case.
    """
    return kmeans_sweep(df, key, features, [k], starts, seed)[int(k)]


#: Points of a block that are compared with another block at a time, so that their distances stay in the processor's cache.
_STRIP_ROWS = 32
#: Blocks that one task compares a block with.
_BLOCKS_PER_GROUP = 8


def silhouette(labels: DataFrame, key: str, features: Sequence[str], segment: str, block_rows: int = 8192):
    """Exact mean Euclidean silhouette of one labelling; see :func:`silhouettes`."""
    return silhouettes(labels, key, features, [segment], block_rows)[segment]


def silhouettes(labels: DataFrame, key: str, features: Sequence[str], segments: Sequence[str], block_rows: int = 8192) -> dict:
    """Exact mean Euclidean silhouette of several labellings of the same points (a lone member scores 0).

    Every pair of points is compared, so the work grows with their square.  It
    is cut into equal pieces: points are hashed into blocks of about
    ``block_rows``, packed into one row each, and a group holds one block and a
    few others that it is compared with.  A group returns its points' summed
    distances to every segment of all labellings as one row, and groups are spread
    over as many tasks as there are groups, so more points mean more tasks, not
    longer ones.  A labelling with fewer than two non-empty segments has None.
    """
    features, segments = list(features), list(segments)
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.col(s).cast("int").alias("segment")) for i, s in enumerate(segments)]))
    sizes = sorted((r["which"], r["segment"], r["count"]) for r in labels.select(each.alias("l")).where("l.segment is not null").groupBy("l.which", "l.segment").count().collect())
    columns = [[c for c, (which, _, _) in enumerate(sizes) if which == i] for i in range(len(segments))]
    names, size = np.array([s for _, s, _ in sizes]), np.array([n for _, _, n in sizes], float)
    if not sizes:
        return dict.fromkeys(segments)
    blocks = max(1, math.ceil(sum(n for which, _, n in sizes if which == 0) / block_rows))
    turns, width = math.ceil(blocks / _BLOCKS_PER_GROUP), len(features) + len(segments)
    points = labels.select(
        F.pmod(F.xxhash64(F.col(key).cast("string"), *features), F.lit(blocks)).cast("int").alias("block"),
        *[F.col(f).cast("double").alias(f"v{j}") for j, f in enumerate(features)],
        *[F.col(s).cast("double").alias(f"v{len(features) + i}") for i, s in enumerate(segments)],
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": rows["block"].iloc[:1], "data": [rows[[f"v{j}" for j in range(width)]].to_numpy(dtype=float).tobytes()]})

    def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The points' features, and a 1 for each of their segments."""
        found = np.frombuffer(data).reshape(-1, width)
        member = np.zeros((len(found), len(sizes)))
        for i, own in enumerate(columns):
            member[:, own] = found[:, len(features) + i, None] == names[own]
        return found[:, : len(features)], member

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["data"][rows["own"]]
        if own.empty:  # no point fell into this block
            return pd.DataFrame({"target": [], "data": [], "total": []})
        own = own.iloc[0]
        x, _ = unpack(own)
        total = np.zeros((len(x), len(sizes)))
        for data in rows["data"][~rows["own"]]:
            others, member = unpack(data)
            others = np.ascontiguousarray(others.T)
            for at in range(0, len(x), _STRIP_ROWS):
                some = x[at : at + _STRIP_ROWS]
                square = np.zeros((len(some), others.shape[1]))
                for j in range(len(features)):
                    gap = some[:, j, None] - others[j]
                    gap *= gap
                    square += gap
                total[at : at + _STRIP_ROWS] += np.sqrt(square, out=square) @ member
        return pd.DataFrame({"target": rows["target"].iloc[:1], "data": [own], "total": [total.tobytes()]})

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        _, member = unpack(rows["data"].iloc[0])
        total = sum(np.frombuffer(t) for t in rows["total"]).reshape(member.shape)
        out = []
        for i, own in enumerate(columns):
            inside = member[:, own] > 0
            mine = inside @ size[own]
            a = (total[:, own] * inside).sum(axis=1) / np.maximum(mine - 1, 1)
            b = np.where(inside, np.inf, total[:, own] / size[own]).min(axis=1)
            most = np.maximum(a, b)
            out.append((i, float(np.divide(b - a, most, out=np.zeros(len(a)), where=(mine > 1) & (most > 0) & np.isfinite(b)).sum())))
        return pd.DataFrame(out, columns=["which", "s"])

    # A block goes once to each of its own groups, and once to every block that is compared with it.
    at = lambda target, turn, own: F.struct(target.cast("int").alias("target"), turn.cast("int").alias("turn"), F.lit(own).alias("own"))
    itself = F.transform(F.sequence(F.lit(0), F.lit(turns - 1)), lambda t: at(F.col("block"), t, True))
    others = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: at(b, F.floor(F.col("block") / _BLOCKS_PER_GROUP), False))
    packed = points.groupBy("block").applyInPandas(pack, "block int, data binary")
    sent = packed.select(F.explode(F.concat(itself, others)).alias("to"), "data").select("to.*", "data").repartition(blocks * turns, "target", "turn")
    compared = sent.groupBy("target", "turn").applyInPandas(compare, "target int, data binary, total binary")
    found = {r["which"]: r["s"] for r in compared.groupBy("target").applyInPandas(score, "which int, s double").groupBy("which").agg(F.sum("s").alias("s")).collect()}
    return {name: float(found[i] / sum(size[columns[i]])) if len(columns[i]) > 1 else None for i, name in enumerate(segments)}


def silhouette_bounds(labels: DataFrame, features: Sequence[str], segments: Sequence[str], balls: int = 4096) -> DataFrame:
    """Mean silhouette of several labellings, approximately, with limits that hold for certain.

    The points of a segment within one cell of a grid, whose lines follow the
    points' quantiles, stand together at their mean.  A distance to such a ball is wrong by no more than the point's own distance from the mean, so
    a ball's spread bounds the error of ``silhouette`` between ``low`` and
    ``high``.  A grid has at most ``balls`` cells whatever the number of points, and
    every point is compared with these only: the cost grows in proportion to the points.

    One row per labelling; the values are null with fewer than two segments.  A lone member scores 0.
    """
    features, segments = list(features), list(segments)
    points = labels.select(*[F.col(f).cast("double").alias(f"x{j}") for j, f in enumerate(features)], *[F.col(s).cast("int").alias(f"s{i}") for i, s in enumerate(segments)])
    axes = range(len(features))
    bins = max(1, int(balls ** (1 / len(features)) + 1e-9))
    edges = points.agg(*[F.percentile_approx(f"x{j}", [i / bins for i in range(1, bins)] or [1.0]) for j in axes]).first()
    cell = F.lit(0)
    for j in axes:
        for_axis = F.array(*[F.lit(e) for e in dict.fromkeys(edges[j] or [0.0])])
        cell = cell * bins + F.size(F.filter(for_axis, lambda e: e < F.col(f"x{j}")))
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.col(f"s{i}").alias("segment")) for i in range(len(segments))])).alias("label")
    sums = [F.sum(f"x{j}") for j in axes] + [F.sum(F.col(f"x{j}") * F.col(f"x{j}")) for j in axes]
    cells = points.select("*", cell.alias("cell"), each).groupBy("label.which", "label.segment", "cell").agg(F.count(F.lit(1)), *sums).collect()
    grids = []
    for i in range(len(segments)):
        own = np.array([[float(v) for v in r[1:]] for r in cells if r[0] == i]).reshape(-1, 3 + 2 * len(features))
        names, segment = np.unique(own[:, 0], return_inverse=True)
        n, centre, square = own[:, 2], own[:, 3 : 3 + len(features)] / own[:, 2:3], own[:, 3 + len(features) :].sum(axis=1)
        spread = np.sqrt(np.maximum(square / n - (centre * centre).sum(axis=1), 0))  # at least the mean distance from the centre
        weight = np.zeros((len(own), len(names)))
        weight[np.arange(len(own)), segment] = n
        grids.append((names, centre, weight, weight.sum(axis=0), spread @ weight))

    def score(a, b):
        return np.divide(b - a, np.maximum(a, b), out=np.zeros(len(a)), where=np.maximum(a, b) > 0)

    def compare(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                x = rows[[f"x{j}" for j in axes]].to_numpy()
                for i, (names, centre, weight, size, error) in enumerate(grids):
                    if len(names) < 2:
                        continue
                    own = np.searchsorted(names, rows[f"s{i}"].to_numpy())
                    total = np.sqrt(((x[:, None, :] - centre[None]) ** 2).sum(axis=2)) @ weight
                    line, others = np.arange(len(x)), np.maximum(size[own] - 1, 1)
                    a, a_error = total[line, own] / others, error[own] / others
                    mean, off = total / size, error / size
                    mean[line, own] = np.inf
                    b, b_low, b_high = mean.min(axis=1), np.maximum((mean - off).min(axis=1), 0), (mean + off).min(axis=1)
                    found = [score(a, b), score(a + a_error, b_low), score(np.maximum(a - a_error, 0), b_high)]
                    yield pd.DataFrame([[i, len(x), *(float(s[size[own] > 1].sum()) for s in found)]], columns=["which", "n", "s", "low", "high"])

    per = points.mapInPandas(compare, "which int, n long, s double, low double, high double").groupBy("which").agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in ("s", "low", "high")])
    names = labels.sparkSession.createDataFrame([*enumerate(segments)], "which int, labelling string")
    return names.join(per, "which", "left").select("labelling", F.col("s").alias("silhouette"), "low", "high")


def one_hot(df: DataFrame, columns: Sequence[str], numeric: Sequence[str] = ()) -> tuple[DataFrame, list[str], DataFrame]:
    """Sparse 0/1 indicators for the levels of each categorical column, without the first in sorted order.

    The levels are a table: column, level and position.  Rows look up their
    position there and get one sparse vector per column, so neither the plan nor
    the driver grows with the number of levels.  Null has no indicator.

    Returns the encoded DataFrame, the feature columns (``numeric`` first), and
    the name ``<column>_<level>`` of each position in the features put together.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns])
    levels = df.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct()
    # One short row per distinct level; the model holds a coefficient for each of them anyway.
    place = F.row_number().over(Window.partitionBy("column").orderBy("level")) - 2
    levels = levels.withColumn("position", place).where("position >= 0").checkpoint()
    names = df.sparkSession.createDataFrame([*enumerate(numeric)], "position int, feature string")
    used, offset = list(numeric), len(numeric)
    for c in columns:
        own = levels.where(F.col("column") == c)
        known = own.select(F.col("level").alias("__level"), F.col("position").cast("double").alias("__found"))
        df = df.join(known, F.col(c) == F.col("__level"), "left").withColumn("__at", F.coalesce("__found", F.lit(-1.0)))
        sizes = known.select(F.col("__found").alias("__at")).unionByName(df.sparkSession.range(1).select(F.lit(0.0).alias("__at")))
        encoder = OneHotEncoder(inputCol="__at", outputCol=f"__levels_{c}", handleInvalid="keep").fit(sizes)
        df = encoder.transform(df).drop("__level", "__found", "__at")
        names = names.unionByName(own.select((F.col("position") + offset).alias("position"), F.concat_ws("_", "column", "level").alias("feature")))
        used.append(f"__levels_{c}")
        offset += encoder.categorySizes[0]
    return df, used, names


def stratified_split(df: DataFrame, label: str, key: str, test: float = 0.3, seed: int = 42, out: str = "is_test") -> DataFrame:
    """Seeded split holding out ``round(test * n_class)`` rows of each class.

    Rows are ranked within their class by a seeded hash of ``key`` (ties by
    key) using range-bucketed running counts, so the split is exact per
    class and needs no single-task window.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = rank_within(df.withColumn("__h", h), "__h", by=[label], tiebreak=[key], out="__rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    ranked = ranked.join(F.broadcast(sizes), label)
    return ranked.withColumn(out, F.col("__rank") <= F.round(F.col("__n") * F.lit(test))).drop("__h", "__rank", "__n")


def fit_logistic(
    train: DataFrame, label: str, features: Sequence[str], c: float = 1.0, balanced: bool = True, max_iter: int = 2000
):
    """L2-penalised logistic regression with an intercept on unscaled features.

    The objective is ``C * sum(w_i * loss_i) + ||beta||² / 2`` with class
    weights ``n / (2 n_class)`` when ``balanced``; in MLlib's averaged form
    that is ``regParam = 1 / (C * sum w)`` with ``standardization`` off.
    Returns the fitted model and the list of feature names.
    """
    features = list(features)
    d = VectorAssembler(inputCols=features, outputCol="__features").transform(train)
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    if balanced:
        w = F.lit(0.0)
        for cls, cnt in counts.items():
            w = F.when(F.col(label) == F.lit(cls), F.lit(n / (len(counts) * cnt))).otherwise(w)
        d = d.withColumn("__w", w)
        total_w = float(n)
    else:
        d = d.withColumn("__w", F.lit(1.0))
        total_w = float(n)
    lr = LogisticRegression(
        featuresCol="__features", labelCol=label, weightCol="__w", regParam=1.0 / (c * total_w),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-7,
    )
    model = lr.fit(d.withColumn(label, F.col(label).cast("double")))
    return model, features


def score_logistic(model, df: DataFrame, features: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` (of class 1) and ``predicted`` (1 when probability >= threshold)."""
    d = VectorAssembler(inputCols=list(features), outputCol="__features").transform(df)
    model = model.copy()
    model.setFeaturesCol("__features").setProbabilityCol("__prob").setPredictionCol("__pred").setRawPredictionCol("__raw")
    scored = model.transform(d)
    prob = vector_to_array("__prob")[1]
    return scored.withColumn("probability", prob).withColumn(
        "predicted", (F.col("probability") >= F.lit(threshold)).cast("int")
    ).drop("__features", "__prob", "__pred", "__raw")


def odds_ratios(model, names: DataFrame) -> DataFrame:
    """Coefficient per raw feature unit and its odds ratio, ranked largest first (ties by name).

    ``names`` has the name of each position in the model's features, see :func:`one_hot`.
    """
    coefficients = [*enumerate(map(float, model.coefficients.toArray()))]
    df = names.sparkSession.createDataFrame(coefficients, "position int, coefficient double").join(names, "position")
    df = df.select("feature", "coefficient", F.exp("coefficient").alias("odds_ratio"))
    w = Window.orderBy(F.col("odds_ratio").desc(), F.col("feature").asc())  # one row per feature of the model
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
