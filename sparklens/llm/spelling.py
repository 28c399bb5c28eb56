"""Groups of spelling variants: rare words that differ from a frequent one by a single edit."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .simhash import LOWER
from .store import WorkFolder
from .tokens import text_groups

#: A word is a maximal run of Latin letters.
LETTERS = "a-zA-ZÀ-ÿ"
#: Words whose letter counts are multiplied with each other at a time.
BLOCK = 1024
#: Words of a block that stay together; larger blocks are cut.
SLICE = 4096
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000


def word_counts(docs: DataFrame, min_letters: int) -> DataFrame:
    """word and n: how often each word of at least ``min_letters`` occurs in ``docs`` (text), A-Z in lower case."""
    found = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([*counts.keys()], pa.string()), pa.array([*counts.values()], pa.int64())], names=["word", "n"])

        for group in text_groups(batches):
            for text in group.column("text").drop_null().cast(pa.binary()).to_pylist():
                counts.update(found.findall(text.translate(LOWER).decode(errors="replace")))
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``, which is as long or one letter longer."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs in each word, one row for a word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, column = np.unique(codes, return_inverse=True)
    row = np.repeat(np.arange(len(words)), [*map(len, words)])
    return np.bincount(row * len(letters) + column, minlength=len(words) * len(letters)).reshape(len(words), -1).astype(np.float32)


def _near_pairs(cells: list[str], ends: list[int], sides: list[int | None], longer: list[bool], words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of words of one cell that are one edit apart, the shorter one first; rows are in order of ``cells``.

    The squared distance of two words' letter counts is ``|a|^2 + |b|^2 - 2 ab``.
    A matrix product gives it for all pairs of two blocks.  One edit changes it
    by two at most, so only pairs up to that are compared letter by letter.
    """
    counts = _letter_counts(words)
    norms = (counts * counts).sum(axis=1)
    cell = np.cumsum([False, *(a != b for a, b in zip(cells, cells[1:]))])
    short, long = np.flatnonzero(~np.array(longer)), np.flatnonzero(longer)
    for left in range(0, len(short), BLOCK):
        a = short[left : left + BLOCK]
        for others in (short[left:], long):
            first, last = np.searchsorted(cell[others], [cell[a[0]], cell[a[-1]] + 1])
            for right in range(first, last, BLOCK):
                b = others[right : min(right + BLOCK, last)]
                near = norms[a][:, None] + norms[b] - 2 * (counts[a] @ counts[b].T) <= 2
                near &= cell[a][:, None] == cell[b]
                if others is not long:
                    near &= a[:, None] < b
                for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
                    i, j = int(a[i]), int(b[j])
                    half = len(words[i]) // 2
                    known = ends[i] and words[i][:half] == words[j][:half]  # they meet by their first letters too
                    if not known and (sides[i] is None or sides[i] != sides[j]) and _one_edit(words[i], words[j]):
                        yield i, j


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words (a, b) of ``counts`` (distinct word, n) that are exactly one edit apart, each once, with a_n and b_n.

    An edit lies in one half of a word, so the other half is the same in both.
    Words therefore meet in blocks of one length and the next that share their
    first or their last letters.  A block of over SLICE words is cut into slices,
    and each pair of slices is compared in a cell of its own, so no task holds a large block.
    """
    size, half = F.length("word"), F.floor(F.col("length") / 2).cast("int")
    rows = counts.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("longer"), size.alias("size"))
    rows = rows.withColumn("length", F.col("size") - F.col("longer").cast("int"))
    rows = rows.select("word", "n", "longer", "length", F.explode(F.array(F.lit(0), F.lit(1))).alias("end"), half.alias("half"))
    part = F.when(F.col("end") == 0, F.substring(F.col("word"), F.lit(1), F.col("half"))).otherwise(F.right(F.col("word"), F.col("half")))
    rows = rows.select("word", "n", "longer", "end", F.concat_ws(":", "length", "end", part).alias("block"))
    blocks = rows.groupBy("block").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"), F.count("*").alias("members"), F.min("longer").alias("all_longer"))
    rows = rows.join(blocks.where("members > 1 and not all_longer").select("block", "slices"), "block")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    cell = F.concat_ws(":", "block", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    rows = rows.select(cell, "end", F.when(F.col("own") != F.col("other"), F.col("own")).alias("side"), "longer", "word", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def pairs(rows: list[tuple]) -> pa.RecordBatch:
            *keys, words, n = map(list, zip(*rows))
            found = np.array([*_near_pairs(*keys, words)], np.int64).reshape(-1, 2)
            word, n = pa.array(words, pa.string()), pa.array(n, pa.int64())
            return pa.RecordBatch.from_arrays([x.take(pa.array(found[:, side])) for side in (0, 1) for x in (word, n)], names=["a", "a_n", "b", "b_n"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= 4 * BLOCK and row[0] != held[-1][0]:
                    yield pairs(held)
                    held = []
                held.append(row)
        if held:
            yield pairs(held)

    dealt = rows.repartition("cell").sortWithinPartitions("cell", "longer", "word")
    return dealt.mapInArrow(run, "a string, a_n long, b string, b_n long")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, n, n_near, form, form_n and root for every word of ``docs`` (text) with ``min_letters`` and ``min_count`` occurrences.

    Words are near if exactly one inserted, deleted or replaced letter separates
    them; n_near counts a word's near words.  ``form`` is the most frequent of them (on a tie
    the first in code-point order) if it occurs ``ratio`` times as often as the
    word at least, else null.  ``root`` is where following forms ends; a word without a form is its own root.

    Null and empty texts have no words, repeated rows count each time, texts are
    read whole, and other columns are ignored.  An empty table gives an empty result.
    """
    folder = WorkFolder(docs.sparkSession, "spelling")
    counts = folder.save(word_counts(docs, min_letters).where(F.col("n") >= min_count), "counts")
    pairs = folder.save(near_words(counts), "pairs")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    both = both.union(pairs.select("b", "a", "a_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = counts.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    rows = folder.save(rows.withColumns({"form": F.when(frequent, F.col("form")), "form_n": F.when(frequent, F.col("form_n"))}), "forms")
    return rows.join(_roots(rows, folder, ratio), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(rows: DataFrame, folder: WorkFolder, ratio: int) -> DataFrame:
    """word and root for the words that have a form.

    Each step leads to a word ``ratio`` times as frequent, which bounds a
    chain's length.  Every pass doubles the steps that are taken at once.
    """
    low, high = rows.agg(F.min("n"), F.max("n")).first()
    steps = log(high / low, ratio) if low else 0
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(ceil(log(max(steps, 1), 2)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = folder.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{turn}")
    return roots
