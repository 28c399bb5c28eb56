"""Periodic runs against a search of every period."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparklens.llm.periodic_runs import periodic_runs, run_summary, runs


def every_period(words):
    """start, length and smallest period of all runs, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


REPEATED = st.builds(lambda part, times, extra: part * times + part[:extra], st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7), st.integers(0, 8))


@settings(max_examples=300, deadline=None)
@given(st.lists(REPEATED, max_size=5))
def test_runs_equal_a_search_of_every_period(parts):
    words = [w for part in parts for w in part]
    assert runs(np.array(words, np.int64)) == every_period(words)


def test_texts_with_odd_rows(spark):
    long = " ".join(["tick"] * 50_000)
    rows = [(1, "a b a b a b a b c"), (1, "a b a b a b a b c"), (2, None), (3, ""), (None, "x x x x x x"), (4, "x x x x x"), (5, long), (6, "X x\tX\nx X x X x x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1)).withColumn("collapsed", F.lit("z"))
    found = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {
        (1, 9): ([(0, 8, 2)], "a b c"), (2, 0): ([], ""), (3, 0): ([], ""), (None, 6): ([(0, 6, 1)], "x"), (4, 5): ([], "x x x x x"),
        (5, 50_000): ([(0, 50_000, 1)], "tick"), (6, 8): ([], "X x X x X x X x x"),
    }
    assert periodic_runs(docs).count() == len(rows)
    assert periodic_runs(docs.where("false")).count() == 0


def test_summary_names_the_longest_run_and_the_first_of_equals(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b d d d d d d d d d"), (2, "none")], "doc_id long, text string")
    one, two = run_summary(periodic_runs(docs)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 6, 9, 2, 4500)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256 == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
