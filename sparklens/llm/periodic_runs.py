"""Stretches of text that repeat one period of words over and over, and text without the repeats."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import text_groups

#: A run holds its period at least this often, and this many words.
MIN_PERIODS = 4
MIN_WORDS = 6


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The same number for the same pair of names, or -1 for a pair that occurs once."""
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    out = np.empty(len(order), np.int64)
    out[order] = np.where(new[:-1] & new[1:], -1, np.cumsum(new[:-1]))
    return out


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags at which the same gram of words follows itself, for lags from ``width`` to under twice that.

    A run of period q overlaps itself, moved by q, in 3 q words at least.  So
    grams of ``3 * width`` words lie whole in every overlap of their lags.  They
    are at least as long as the period, hence the next place of the run's first
    gram is one period on, and pairs of neighbouring places find every run.

    Grams get exact names by doubling: two names side by side make the name of
    the longer gram.  Only places whose gram occurs again stay.
    """
    width, size = 1, len(words)
    at = np.arange(size)
    name = _names(words, words)
    while True:
        at = at[(name[at] >= 0) & (at + width < size)]
        at = at[name[at + width] >= 0]
        if not len(at):
            return
        double = np.full(size, -1)
        double[at] = _names(name[at], name[at + width])
        at = at[double[at] >= 0]
        gram = at[at + width < size]
        gram = gram[double[gram + width] >= 0]
        gram = gram[np.lexsort((double[gram + width], double[gram]))]  # places stay in order within a gram
        lag = np.diff(gram)
        same = (np.diff(double[gram]) == 0) & (np.diff(double[gram + width]) == 0) & (lag >= width) & (lag < 2 * width)
        yield gram[:-1][same], lag[same]
        name, width = double, 2 * width


def _equal_words(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, in steps of 1 or -1, equal the word ``lag`` further on."""
    found, block = 0, 16
    while True:
        lo, hi = (at + found, at + found + block) if step > 0 else (at - found - block + 1, at - found + 1)
        lo, hi = max(lo, 0), min(hi, len(words) - lag)
        if lo >= hi:
            return found
        differ = words[lo:hi] != words[lo + lag : hi + lag]
        if differ.any():
            return found + int((differ if step > 0 else differ[::-1]).argmax())
        found, block = found + hi - lo, 4 * block


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run in ``words`` (numbers), by start, then period.

    Each seed is extended along its diagonal, the pairs of words that are one lag
    apart.  For each lag, a table holds the furthest word covered so far; seeds
    before it belong to a stretch that is known already.
    """
    found: dict[tuple[int, int], int] = {}
    for places, lags in _seeds(words):
        order = np.lexsort((places, lags))
        covered: dict[int, int] = {}
        for at, lag in zip(places[order].tolist(), lags[order].tolist()):
            if at < covered.get(lag, 0):
                continue
            end = at + _equal_words(words, at, lag, 1)
            start = at - _equal_words(words, at - 1, lag, -1)
            covered[lag] = end + 1
            length = end + lag - start
            if length >= max(MIN_WORDS, MIN_PERIODS * lag):
                found[start, length] = min(lag, found.get((start, length), lag))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period) and collapsed for every row of ``docs`` (doc_id, text).

    Words are stretches without ASCII white space, numbered from 0.  A run is a
    stretch of at least MIN_PERIODS periods and MIN_WORDS words that can't be
    made longer.  ``collapsed`` has the words joined by one space, without those
    that a run repeats after its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows stay, null ids too, and other columns are ignored.  Texts are
    searched whole; a task holds about 4 MB of them at a time, or one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for group in text_groups(batches):
            numbers: dict[bytes, int] = {}
            texts = [(text or b"").split() for text in group.column("text").cast(pa.binary()).to_pylist()]
            coded = array("q")
            for words in texts:
                coded.extend([numbers.setdefault(w, len(numbers)) for w in words])
            sizes = np.array([*map(len, texts)], np.int64)
            ends = np.cumsum(sizes)
            whole = np.frombuffer(coded, np.int64) + len(numbers) * np.repeat(np.arange(len(texts)), sizes)  # no word is shared by two texts
            found: list[list[dict[str, int]]] = [[] for _ in texts]
            for start, length, period in runs(whole):
                row = int(np.searchsorted(ends, start, "right"))
                found[row].append({"start": start - int(ends[row] - sizes[row]), "length": length, "period": period})
            for row, spans in enumerate(found):
                if spans:
                    keep = np.ones(len(texts[row]), bool)
                    for span in spans:
                        keep[span["start"] + span["period"] : span["start"] + span["length"]] = False
                    texts[row] = [texts[row][i] for i in np.flatnonzero(keep).tolist()]
            collapsed = pa.array([*map(b" ".join, texts)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), pa.array(sizes), pa.array(found, kind), collapsed], names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: how many runs, the longest (then first, then shortest period) with its exponent, and digests.

    exponent_milli is 1000 times the length over the period, rounded down.
    runs_sha256 covers a line ``start,length,period`` for each run, and
    collapsed_sha256 the collapsed text.  Without a run, the longest is null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return rows.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
