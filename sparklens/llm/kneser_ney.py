"""An interpolated modified Kneser-Ney model of word pairs.

Spark counts the pairs.  The counts are stored as sorted arrays of hashes, one
set of files for each shard, which workers map into memory to score texts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .simhash import LOWER
from .store import WorkFolder
from .tokens import text_groups

U64 = np.uint64
#: A byte that no text holds stands for the end of each, and its hash for what comes before the first word.
END = b"\xff"
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: One random number for each byte at each of 64 places in a word.
CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, (64, 256), dtype=np.uint64)
#: Tokens whose pairs are counted together before they are shuffled.
BLOCK_TOKENS = 2_000_000
#: Numbers kept for a word: its occurrences, the different words before it, and
#: the words after it that follow it once, twice, three times or more, exactly three and exactly four times.
FIELDS = ("count", "before", "once", "twice", "more", "three", "four")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of ``texts``, with an end after each text, and the number of tokens of each text."""
    data = np.frombuffer(b"".join(t.translate(LOWER) + b"\n" + END + b"\n" for t in texts), np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))  # starts and ends of words in turn
    starts, ends = edges[::2], edges[1::2]
    inside = np.flatnonzero(~space)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(inside)) - np.repeat(first, sizes)
    codes = CODES[place & 63, data[inside]]
    if len(sizes) and sizes.max() > 64:
        codes *= (place >> 6).astype(U64) * U64(2) + U64(1)
    hashes = _mix(np.add.reduceat(codes, first)) if len(first) else np.zeros(0, U64)
    last = np.flatnonzero(data[starts] == END[0])
    return hashes, np.diff(last, prepend=-1)


END_HASH = word_hashes([b""])[0][0]


def _before(words: np.ndarray) -> np.ndarray:
    """The token before each one; an end stands before the first word of a text."""
    return np.concatenate([[END_HASH], words[:-1]]).astype(U64)


def _lead(before: np.ndarray, words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """What decides on a pair's shard: its first word, or both words if the first is a ``frequent`` one."""
    at = np.minimum(np.searchsorted(frequent, before), len(frequent) - 1)
    return np.where(frequent[at] == before, before ^ words, before)


def _pair_keys(before: np.ndarray, words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Keys of pairs that sort by shard."""
    return (_lead(before, words, frequent) & U64(0xFFFFFF << 40)) | (_mix(before * U64(3) + words) >> U64(24))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> U64(40)) * U64(shards)) >> U64(24)


def _sums(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct ``keys`` in order, and the sums of each of ``values`` for them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return [keys[first], *[np.add.reduceat(v[order], first) if len(first) else v for v in values]]


def _pairs(before: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs, by their first word, and their summed counts."""
    order = np.lexsort((words, before))
    before, words, counts = before[order], words[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (words[1:] != words[:-1])]))
    return before[first], words[first], np.add.reduceat(counts, first)


def _mounted(path: str) -> str:
    """``path`` as files are opened by it; the shared folder has to be mounted on every executor to be mapped."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder, to map the model into memory: {path}")
    return url.path


def _store(path: str, name: str, array: np.ndarray) -> None:
    """Write an array whole or not at all, so that a repeated task can't spoil it."""
    part = f"{path}/.{name}-{uuid.uuid4().hex}.npy"
    np.save(part, array)
    os.replace(part, f"{path}/{name}.npy")


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the totals that turn counts into probabilities."""

    path: str
    shards: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    spare: float  # the share of the word level that goes to all words alike
    frequent: np.ndarray  # first words whose pairs are spread over all shards
    stored: frozenset[str]  # the shards that have any words or pairs

    def _find(self, name: str, keys: np.ndarray, fields: Iterable[str]) -> list[np.ndarray]:
        """The stored ``fields`` for sorted ``keys``; 0 where a key is not stored."""
        out = [np.zeros(len(keys)) for _ in fields]
        edges = np.searchsorted(_shard(keys, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)).tolist():
            if f"{name}-{shard}" not in self.stored:  # no training text has such a word
                continue
            some = slice(edges[shard], edges[shard + 1])
            stored = np.load(f"{self.path}/{name}-{shard}-key.npy", mmap_mode="r")
            at = np.minimum(np.searchsorted(stored, keys[some]), len(stored) - 1)
            hit = stored[at] == keys[some]
            for column, field in zip(out, fields):
                column[some] = np.where(hit, np.load(f"{self.path}/{name}-{shard}-{field}.npy", mmap_mode="r")[at], 0)
        return out

    def probabilities(self, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each word after the one before it, and how often the word was seen."""
        both, place = np.unique(np.concatenate([before, words]), return_inverse=True)
        count, preceding, once, twice, more = self._find("word", both, FIELDS[:5])
        lower = (preceding - _discount(preceding, self.word_discounts)) / max(self.pairs, 1) + self.spare / (self.words + 1)
        rest = np.where(count > 0, (np.stack([once, twice, more], axis=1) @ np.array(self.pair_discounts)) / np.maximum(count, 1), 1.0)
        first, second = place[: len(before)], place[len(before) :]
        keys, at = np.unique(_pair_keys(before, words, self.frequent), return_inverse=True)
        (seen,) = self._find("pair", keys, ["count"])
        higher = (seen - _discount(seen, self.pair_discounts))[at] / np.maximum(count[first], 1)
        return higher + rest[first] * lower[second], count[second]


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(int)]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken from counts of one, two, and three or more; half of the count where there are too few to tell."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = [k - (k + 1) * y * after / now if now and after else k / 2 for k, now, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return tuple(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))


def frequent_words(docs: DataFrame, most: int) -> np.ndarray:
    """Sorted hashes of up to ``most`` words of ``docs`` (text), with all that make up over 2 / ``most`` of the tokens.

    A block of texts reports the words that make up over 1 / ``most`` of it.  So at
    least half of such a word's occurrences are reported, and no more than
    ``most`` words can have as many.  The end of a text is always among the result.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            words = word_hashes([t or b"" for t in group.column("text").cast(pa.binary()).to_pylist()])[0]
            found, count = np.unique(words, return_counts=True)
            often = count * most > len(words)
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(count[often])], names=["word", "n"])

    reported = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(report, "word long, n long")
    top = reported.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()
    return np.unique(np.array([r["word"] for r in top] + [END_HASH.view(np.int64)], np.int64).view(U64))


def train(docs: DataFrame, shards: int | None = None) -> Model:
    """Count all word pairs of ``docs`` (text) and store them in the shared folder.

    A null text is an empty one, which has an end only; repeated rows count
    again.  Without rows, the model gives every word the same probability.
    ``shards`` should grow with the texts: a task holds the pairs of one shard.
    By default it is Spark's number of shuffle partitions.  Pairs that begin with
    a frequent word are spread over all shards.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = _mounted(WorkFolder(spark, "word-pairs").path)
    os.makedirs(path)
    frequent = frequent_words(docs, 8 * shards)

    names = [*FIELDS, "words", "b1", "b2", "b3", "b4"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def dealt() -> pa.RecordBatch:
            words = np.concatenate(waiting)
            before, words, counts = _pairs(_before(words), words, np.ones(len(words), np.uint32))
            to = _shard(_lead(before, words, frequent), shards)
            order = np.argsort(to, kind="stable")
            before, words, counts = before[order], words[order], counts[order]
            edges = np.searchsorted(to[order], np.arange(shards + 1))
            rows = []
            for shard in np.flatnonzero(np.diff(edges)).tolist():
                some = slice(edges[shard], edges[shard + 1])
                first, size = np.unique(before[some], return_counts=True)
                rows.append((shard, first.tobytes(), size.astype(np.uint32).tobytes(), words[some].tobytes(), counts[some].astype(np.uint32).tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)], names=["shard", "before", "sizes", "words", "counts"])

        for group in text_groups(batches):
            waiting.append(word_hashes([t or b"" for t in group.column("text").cast(pa.binary()).to_pylist()])[0])
            if sum(map(len, waiting)) >= BLOCK_TOKENS:
                yield dealt()
                waiting.clear()
        if waiting:
            yield dealt()

    def merge_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        joined = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind)
        before = np.repeat(joined("before", np.uint64), joined("sizes", np.uint32))
        before, words, counts = _pairs(before, joined("words", np.uint64), joined("counts", np.uint32).astype(np.uint64))
        shard = int(rows["shard"].iloc[0])
        keys, stored = _sums(_pair_keys(before, words, frequent), counts)
        _store(path, f"pair-{shard}-count", stored.astype(np.uint32 if stored.max() < 1 << 32 else np.uint64))
        _store(path, f"pair-{shard}-key", keys)
        one = np.ones(len(words), np.uint64)
        after = [(counts == 1), (counts == 2), (counts >= 3), (counts == 3), (counts == 4)]
        seen = _sums(words, counts, one)
        led = _sums(before, *[a.astype(np.uint64) for a in after])
        del before, words
        blank = lambda n: np.zeros(n, np.uint64)
        columns = [np.concatenate([a, b]) for a, b in zip([*seen, *[blank(len(seen[0]))] * 5], [led[0], *[blank(len(led[0]))] * 2, *led[1:]])]
        keys, *columns = _sums(*columns)
        edges = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
        out = []
        for to in np.flatnonzero(np.diff(edges)).tolist():
            some = slice(edges[to], edges[to + 1])
            out.append((to, shard, keys[some].tobytes(), *[c[some].tobytes() for c in columns]))
        return pd.DataFrame(out, columns=["shard", "pair_shard", "key", *FIELDS])

    def merge_words(rows: pd.DataFrame) -> pd.DataFrame:
        keys, *columns = _sums(*[np.frombuffer(b"".join(rows[c]), np.uint64) for c in ("key", *FIELDS)])
        shard = int(rows["shard"].iloc[0])
        for name, column in zip(FIELDS[:5], columns):
            _store(path, f"word-{shard}-{name}", column.astype(np.uint32 if column.max() < 1 << 32 else np.uint64))
        _store(path, f"word-{shard}-key", keys)
        before = columns[1]
        levels = [int((before == n).sum()) for n in (1, 2, 3, 4)]
        stored = [f"word-{shard}", *[f"pair-{p}" for p in rows["pair_shard"].unique()]]
        return pd.DataFrame([[int(c.sum()) for c in columns] + [int((columns[0] > 0).sum()), *levels, stored]], columns=[*names, "stored"])

    pairs = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "shard int, before binary, sizes binary, words binary, counts binary")
    words = pairs.groupBy("shard").applyInPandas(merge_pairs, "shard int, pair_shard int, key binary, " + ", ".join(f"{f} binary" for f in FIELDS))
    totals = words.groupBy("shard").applyInPandas(merge_words, ", ".join(f"{n} long" for n in names) + ", stored array<string>")
    found = totals.agg(*[F.sum(n).alias(n) for n in names], F.array_distinct(F.flatten(F.collect_list("stored"))).alias("stored")).first().asDict()
    stored = frozenset(found.pop("stored"))
    t = {k: v or 0 for k, v in found.items()}
    word_discounts = _discounts(t["b1"], t["b2"], t["b3"], t["b4"])
    levels = (t["b1"], t["b2"], t["words"] - t["b1"] - t["b2"])
    spare = sum(d * n for d, n in zip(word_discounts, levels)) / t["before"] if t["before"] else 1.0
    return Model(path, shards, t["count"], t["words"], t["before"], _discounts(t["once"], t["twice"], t["three"], t["four"]), word_discounts, spare, frequent, stored)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of ``docs`` (doc_id, text).

    ``score`` is the model's log10 probability of the text with its end;
    10 to the power of ``-score / n_tokens`` is the perplexity.  ``base_score``
    is that of single words with half a count added to each.  A null text is an
    empty one.  Repeated rows and null ids are kept; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            words, sizes = word_hashes([t or b"" for t in group.column("text").cast(pa.binary()).to_pylist()])
            chance, count = model.probabilities(_before(words), words)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
            first = np.cumsum(sizes) - sizes
            known, base, total = (np.add.reduceat(x, first) for x in ((count > 0).astype(np.int64), base, np.log10(chance)))
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), *map(pa.array, (sizes.astype(np.int64), known, base, total))], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
