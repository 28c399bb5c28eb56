"""Spelling variants against a comparison of all words."""

import random

import pytest

from sparklens.llm import spelling


def distance_is_one(a, b):
    """Whether one insertion, deletion or replacement separates two different words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=5):
    """Word, n, near words, form, its n and root by comparing every pair."""
    near = {w: [v for v in counts if distance_is_one(w, v)] for w in counts}
    form = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("slice_size", [4096, 5])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, slice_size):
    monkeypatch.setattr(spelling, "SLICE", slice_size)  # small slices cut every block
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(5, 9))): 5 ** rng.randrange(1, 5) for _ in range(150)}
    words |= {"garden": 700, "gardn": 9, "gardens": 130, "gardenss": 25, "gardensss": 5}
    texts = [(i, " ".join([w] * n)) for i, (w, n) in enumerate(words.items())] + [(None, None), (7, ""), (8, "1234567 --")]
    docs = spark.createDataFrame(texts, "word long, text string")
    counts = {w: n for w, n in words.items() if len(w) >= 6}
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected(counts)


def test_words_are_runs_of_latin_letters_with_a_to_z_in_lower_case(spark):
    text = "Éclair-ÉCLAIR éclair×éclair Straße0STRASSE short "
    found = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame([(text * 3,), (text,)], "text string"), 6).collect()}
    assert found == {"Éclair": 8, "éclair×éclair": 4, "straße": 4, "strasse": 4}


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
