"""Language identification by pieces, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary.  A
word's probability is the sum over every way to cut it into pieces, so no
segmentation has to be chosen.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .tokens import text_groups

#: Words are scored in groups of about this many bytes; a worker needs several hundred times as much memory.
GROUP_BYTES = 125_000
LETTER = regex.compile(r"\p{L}")
SPACE = regex.compile(rb"[\x20\x09-\x0D]")
#: Codes with digits, and all other characters than letters.
NO_LETTERS = regex.compile(r"(?<![A-Za-z])[A-Za-z]*+[0-9][A-Za-z0-9]*|[^\p{L}\p{M}]+")
UNKNOWN = "und"
#: Occurrences added to each single byte; a sixteenth of it for each further byte of a piece.
UNSEEN = 0.01
#: How far below its language's own documents a text may be: so many standard deviations, and a quarter of the
#: probability per byte at least, as names, codes and quotations lower it too.
DEVIATIONS, LEAST_GAP = 5, np.log(4)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def _sizes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words))


class Pieces(NamedTuple):
    """A vocabulary as a tree of bytes: the pieces that begin alike share a path from the root, which is node 0."""

    edges: np.ndarray  #: for node 1 and on, its parent times 256 plus the byte that leads to it, in ascending order
    ids: np.ndarray  #: the number of the piece that ends at each node, or -1
    sizes: np.ndarray  #: the bytes of each piece

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> Pieces:
        """All ``pieces`` that can stand in a word, whatever their length, and every single byte."""
        known = sorted({bytes([b]) for b in range(256)} | {p for p in pieces if p and not SPACE.search(p, 1)})
        number = {p: i for i, p in enumerate(known)}
        starts = sorted({p[:n] for p in known for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        node = {b"": 0, **{p: i for i, p in enumerate(starts, 1)}}
        return cls(np.array([node[p[:-1]] << 8 | p[-1] for p in starts]), np.array([-1, *[number.get(p, -1) for p in starts]], np.int32), _sizes(known))


def vocabulary_keys(path: str | None = None) -> Pieces:
    """All pieces in a rank file, by default the one for many languages in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return Pieces.of(base64.b64decode(line.split()[0]) for line in f if line.strip())


def distinct_words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of ``texts``, and for every word its place among them and its text.

    Words are lower-cased and begin with a space, as in the vocabulary.
    """
    rows: dict[bytes, int] = {}
    places, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, text in enumerate(texts):
        found = [rows.setdefault(w, len(rows)) for w in text.lower().encode().split()]
        places.append(np.array(found, np.int64))
        owners.append(np.full(len(found), i, np.int64))
    return [b" " + w for w in rows], np.concatenate(places), np.concatenate(owners)


class Lattice:
    """Every piece that can stand in each of many words, for sums over their segmentations.

    Where no piece reaches across a place, all segmentations are cut there.  The
    parts between such places are summed side by side, byte by byte, and a word's
    probability is the product of its parts'.
    """

    def __init__(self, words: list[bytes], keys: Pieces):
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        at, node, crossed = np.arange(len(data)), data + 1, np.zeros(len(data) + 1, np.int64)  # every byte is a piece
        starts, ends, pieces, size = [], [], [], 1
        while len(at):  # all places at once, one byte further each time
            piece = keys.ids[node]
            whole = np.flatnonzero(piece >= 0)
            starts.append(at[whole])
            ends.append(at[whole] + size)
            pieces.append(piece[whole])
            if size > 1:
                crossed[starts[-1] + 1] += 1  # a place is met once for each size
                crossed[ends[-1]] -= 1
            on = np.flatnonzero(at + size < len(data))
            key = node[on] << 8 | data[at[on] + size]
            edge = np.minimum(np.searchsorted(keys.edges, key), len(keys.edges) - 1)
            some = np.flatnonzero(keys.edges[edge] == key)
            at, node, size = at[on[some]], edge[some] + 1, size + 1
        start, end, piece = map(np.concatenate, (starts, ends, pieces)) if starts else [np.zeros(0, np.int64)] * 3
        cuts = np.flatnonzero(np.cumsum(crossed[:-1]) == 0)  # where parts start
        part = np.searchsorted(cuts, start, "right") - 1
        depth = end - cuts[part]
        order = np.lexsort((end, depth))
        # Each part has a slot for every place in it, both of its ends included.
        self.start, self.end, self.piece = (start + part)[order], (end + part)[order], piece[order]
        self.steps = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
        self.slots = len(data) + len(cuts)
        self.last = np.append(cuts[1:], len(data)) + np.arange(len(cuts))
        lengths = _sizes(words)
        self.first_part = np.searchsorted(cuts, np.cumsum(lengths) - lengths)

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """The log-probability of each part's first bytes, by slot; ``probability`` has a column per language."""
        total = np.zeros((self.slots, probability.shape[1]))
        for a, b in zip(self.steps, self.steps[1:]):
            end = self.end[a:b]
            first = np.flatnonzero(np.diff(end, prepend=-1))
            before = total[end - 1]  # sums are taken relative to the place before, so that long words don't vanish
            sums = np.add.reduceat(np.exp(total[self.start[a:b]] - before) * probability[self.piece[a:b]], first)
            total[end[first]] = before[first] + np.log(sums)
        return total

    def scores(self, probability: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability."""
        return np.add.reduceat(self.forward(probability)[self.last], self.first_part)

    def expected_counts(self, probability: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece occurs over all segmentations, weighted by how likely they are; for one language."""
        total = self.forward(probability)[:, 0]
        share = np.exp(total[self.start] - total[self.end]) * probability[self.piece, 0]
        cut = np.zeros(self.slots)  # how often segmentations are cut at each slot
        cut[self.last] = np.repeat(weights, np.diff(self.first_part, append=len(self.last)))
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            share[a:b] *= cut[self.end[a:b]]
            cut[self.start[a:b]] += share[a:b]
        return np.bincount(self.piece, share, len(probability))


def _lattices(words: list[bytes], keys: Pieces) -> Iterator[tuple[slice, Lattice]]:
    """Lattices of about GROUP_BYTES bytes, and which of the ``words`` each one holds."""
    group = np.cumsum([len(w) for w in words]) // GROUP_BYTES
    edges = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(words)]
    for a, b in zip(edges, edges[1:]):
        yield slice(a, b), Lattice(words[a:b], keys)


def _word_scores(words: list[bytes], keys: Pieces, shares: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((0, shares.shape[1])), *[lattice.scores(shares) for _, lattice in _lattices(words, keys)]])


def _totals(texts: list[str], keys: Pieces, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each text in every language, and the bytes of its words."""
    words, places, owners = distinct_words(texts)
    scores = _word_scores(words, keys, shares)
    total = np.zeros((len(texts), max(1, shares.shape[1])))
    for column in range(shares.shape[1]):
        total[:, column] = np.bincount(owners, scores[places, column], len(texts))
    return total, np.bincount(owners, _sizes(words)[places], len(texts))


def _far_below(rates: np.ndarray, length: np.ndarray, usual: np.ndarray) -> np.ndarray:
    mean, between, within = usual.T
    return (length == 0) | (rates < mean - np.maximum(LEAST_GAP, DEVIATIONS * np.sqrt(between + within / np.maximum(length, 1))))


def _learn(texts: list[str], keys: Pieces, rounds: int) -> np.ndarray:
    """The probability of each piece in ``texts``, as one column, by expectation and maximisation."""
    words, places, _ = distinct_words(texts)
    weights = np.bincount(places, minlength=len(words)).astype(float)
    unseen = UNSEEN / 16.0 ** (keys.sizes - 1)  # long pieces of other languages must not make their words likely
    lattices, share = list(_lattices(words, keys)), np.full((len(keys.sizes), 1), 1 / len(keys.sizes))
    for _ in range(rounds):
        counts = sum((lattice.expected_counts(share, weights[some]) for some, lattice in lattices), unseen)
        share = (counts / counts.sum())[:, None]
    return share


def _sample(docs: DataFrame, sample_docs: int) -> DataFrame:
    """lang and text of up to ``sample_docs`` documents of each language, picked by a hash of their id."""
    ids = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    # Only ids whose hash lies in the lowest part, which holds about twice the sample, are ranked.
    sizes = ids.groupBy("lang").agg(F.count("*").alias("all"))
    ids = ids.join(F.broadcast(sizes), "lang").where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= (2 * sample_docs + 100) / F.col("all"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_docs).select("doc_id", "lang")
    return docs.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text")


def fit_languages(docs: DataFrame, keys: Pieces, sample_docs: int = 400, rounds: int = 4) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (doc_id, text, lang) and a piece probability for each, as columns.

    At most ``sample_docs`` documents of a language are learned from, picked by
    a hash of their id.  Expectation and maximisation run in one task for each
    language.  Rows without text or lang teach nothing.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        share = _learn([t for t in rows["text"] if t], keys, rounds)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "share": [share[:, 0].astype("<f8").tobytes()]})

    fitted = _sample(docs, sample_docs).groupBy("lang").applyInPandas(fit, "lang string, share binary").orderBy("lang").collect()
    return [r["lang"] for r in fitted], np.stack([np.frombuffer(r["share"], "<f8") for r in fitted], axis=1) if fitted else np.zeros((len(keys.sizes), 0))


def usual_rates(docs: DataFrame, keys: Pieces, languages: list[str], sample_docs: int = 400, rounds: int = 4) -> np.ndarray:
    """What a language's own documents reach: a row for each of ``languages``.

    It has the mean log-probability per byte of words without other characters than letters, its variance between documents,
    and the variance that each byte adds within one.  Half of the documents that
    ``fit_languages`` would take are measured after learning from the others.  A
    language with fewer than four documents has no bound.
    """

    def measure(rows: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(NO_LETTERS.sub(" ", t) for t in rows["text"] if t and LETTER.search(t))
        words, places, owners = distinct_words(texts[1::2])
        found = [-np.inf, 0.0, 0.0]
        if len(texts) >= 4:
            size = _sizes(words)[places]
            scores = _word_scores(words, keys, _learn(texts[::2], keys, rounds))[places, 0]
            rates = np.bincount(owners, scores) / np.bincount(owners, size)
            found = [rates.mean(), rates.var(ddof=1), ((scores - rates.mean() * size) ** 2).sum() / size.sum()]
        return pd.DataFrame([[rows["lang"].iloc[0], *map(float, found)]], columns=["lang", "mean", "between", "within"])

    rates = {r["lang"]: r[1:] for r in _sample(docs, sample_docs).groupBy("lang").applyInPandas(measure, "lang string, mean double, between double, within double").collect()}
    return np.array([rates[name] for name in languages]).reshape(-1, 3)


def identify(docs: DataFrame, keys: Pieces, languages: list[str], shares: np.ndarray, keep: Sequence[str] = ("doc_id",), usual: np.ndarray | None = None) -> DataFrame:
    """The columns ``keep``, lang_pred and score of every row of ``docs``; only the column text is looked at.

    The score is the language's share of the probability of the whole text, all
    languages being equally likely beforehand.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    Repeated rows and nulls in other columns are kept.

    With the ``usual`` rates of the languages, a text is ``und`` with score 0 too
    if its words are over DEVIATIONS standard deviations less probable than those
    of its best language's own documents, and their bytes under a quarter as
    probable, even without digits and signs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((keys, shares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, shares = shared.value
        for group in text_groups(batches):
            texts = [t if t and len(languages) and LETTER.search(t) else "" for t in group.column("text").to_pylist()]
            total, length = _totals(texts, keys, shares)
            best = total.argmax(axis=1)
            if usual is not None and len(languages):
                low = np.flatnonzero(_far_below(total.max(axis=1) / np.maximum(length, 1), length, usual[best]))
                letters, length = _totals([NO_LETTERS.sub(" ", texts[i]) for i in low], keys, shares)
                for i in low[_far_below(letters.max(axis=1) / np.maximum(length, 1), length, usual[letters.argmax(axis=1)])]:
                    texts[i] = ""
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            names = [languages[b] if t else UNKNOWN for t, b in zip(texts, best)]
            yield pa.RecordBatch.from_arrays(
                [*[group.column(c) for c in keep], pa.array(names, pa.string()), pa.array([s if t else 0.0 for t, s in zip(texts, score.tolist())], pa.float64())],
                names=[*keep, "lang_pred", "score"],
            )

    kept = docs.select(*keep).schema.fields
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
