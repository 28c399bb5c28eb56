"""Credentials in texts: known forms, and strings that pass as random.

Everything here is Column expressions, so the scan stays inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Padding belongs to a string only at its end: after any other "=" a new string starts, such as the value in NAME=VALUE.
PADDING = r"(?:=+(?![A-Za-z0-9+/_=-]))?"
_SLASHED = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9]*[+/])"
#: Strings of 16 or more characters of one encoding.  A path can be read in several ways, the
#: likeliest first: as one string with slashes, as parts between slashes, and as parts with slashes between hyphens.
CANDIDATES = (
    _SLASHED + r"(?<![_-])[A-Za-z0-9+/]{16,}+(?![_-])" + PADDING,
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+" + PADDING,
    _SLASHED + r"(?:(?<=[_-])[A-Za-z0-9+/]{16,}+|[A-Za-z0-9+/]{16,}+(?=[_-]))" + PADDING,
)
KINDS = ("assign", "access", "hex", "random")
#: Encodings from the narrowest to the widest: the form of a string, and its characters in order.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("^[0-9]+$", None),
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("^[0-9A-F]+$", DIGITS + UPPER[:6]),
    ("^[a-z]+$", LOWER),
    ("^[A-Z]+$", UPPER),
    ("^[A-Za-z]+$", UPPER + LOWER),
    ("^[A-Z2-7]+=*$", UPPER + DIGITS[2:8]),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Z]+$", DIGITS + UPPER),
    ("^[0-9A-Za-z_-]+=*$", UPPER + LOWER + DIGITS + "-_"),
    ("^[0-9A-Za-z+/]+=*$", UPPER + LOWER + DIGITS + "+/"),
)
#: The 100 pairs of letters that are most common in English, French, German and Spanish words; 87 in 100 pairs there are among them.
WORD_PAIRS = (
    "a[acdeinrstu]|b[elo]|c[hio]|d[eio]|e[acdeilnorstuz]|g[ae]|h[aeiost]|i[acenot]|j[a]|k[e]|"
    "l[aeily]|m[ei]|n[abcdeghilorst]|o[finrsu]|p[af]|q[u]|r[aert]|s[aceht]|t[aehiorz]|u[enx]|v[ei]|w[h]|z[u]"
)
#: Strings are compared with strings of like length: from 16, 24, 40 and 64 characters on.
BANDS = (24, 40, 64)


def _matches(text: Column, pattern: str, group: int, fields) -> Column:
    """An array with ``fields(start, match, group)`` for each match; positions are in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(found.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"), F.split(text, pattern, -1).alias("gap"))
    parts = F.slice(parts, 1, F.size(parts) - 1)  # one gap more than matches
    probe = fields(F.lit(0), F.lit(""), F.lit(""))
    empty = F.filter(F.array(probe), lambda _: F.lit(False))
    walked = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), empty.alias("all")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.concat(acc["all"], F.array(fields(acc["at"] + F.length(x["gap"]), x["match"], x["group"]))).alias("all"),
        ),
    )
    return F.when(F.size(found) > 0, walked["all"]).otherwise(empty)


def _spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    found = _matches(text, pattern, group, lambda at, match, part: F.struct(at.alias("start"), F.lit(kind).alias("kind"), (at + F.length(match)).alias("end"), F.length(part).alias("size")))
    return F.transform(F.filter(found, lambda x: x["size"] >= least), lambda x: F.struct(x["start"], x["kind"], x["end"]))


def _word_pair_share(alphabet: str) -> float:
    """The share of WORD_PAIRS, in any case, among all pairs of characters of ``alphabet``."""
    return sum(bool(re.fullmatch(WORD_PAIRS, (a + b).lower())) for a in alphabet for b in alphabet) / max(1, len(alphabet) ** 2)


def _tail(z: Column) -> Column:
    """The share of a normal distribution above ``z``, by a logistic curve."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * F.pow(z, 3))))


def randomness(value: Column) -> Column:
    """How well ``value`` passes as random characters of its encoding: a p-value, null without an encoding.

    Three tests are made on the places of the characters in the encoding's
    alphabet: chi-squared for even use of the alphabet, the number of runs above
    and below its middle, and correlation between neighbours.  A fourth tells
    words by their many common pairs of letters, with Chernoff's bound.  The
    smallest p-value counts, multiplied by their number.
    """
    alphabet = F.coalesce(*[F.when(value.rlike(form), F.lit(chars or "")) for form, chars in ENCODINGS], F.lit(""))
    usual = F.element_at(F.create_map(*[F.lit(x) for _, chars in ENCODINGS for x in (chars or "", _word_pair_share(chars or ""))]), alphabet)
    body = F.rtrim(F.translate(value, "=", " "))
    codes = F.transform(F.split(body, ""), lambda c: F.position(c, alphabet).cast("double"))
    n, size = F.length(body).cast("double"), F.length(alphabet).cast("double")
    state = F.struct(codes.alias("x"), n.alias("n"), size.alias("a"), F.regexp_count(F.lower(body), F.lit(f"(?={WORD_PAIRS})")).cast("double").alias("common"), usual.alias("usual"))

    def battery(s: Column) -> Column:
        x, n, a = s["x"], s["n"], s["a"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
        squares = total(F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda w: w == v)).cast("double"), 2)))
        free = a - 1
        chi = _tail((F.pow(F.greatest(a / n * squares - n, F.lit(0.0)) / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("u"), F.slice(x, 2, F.size(x) - 1).alias("v"))
        high = total(F.transform(x, lambda v: (v > a / 2).cast("double")))
        changes = total(F.transform(pairs, lambda p: ((p["u"] > a / 2) != (p["v"] > a / 2)).cast("double")))
        both = 2 * high * (n - high)
        spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(0.25)))
        runs = 2 * _tail(F.abs(changes - both / n) / spread)
        mean = (a + 1) / 2
        lagged = total(F.transform(pairs, lambda p: (p["u"] - mean) * (p["v"] - mean)))
        serial = 2 * _tail(F.abs(lagged) / F.sqrt(n - 1) / ((a * a - 1) / 12))
        share, usual = s["common"] / (n - 1), s["usual"]
        rare = F.greatest(1 - share, F.lit(1e-9))
        words = F.when(share > usual, F.exp(-(n - 1) * (share * F.log(share / usual) + rare * F.log(rare / (1 - usual))))).otherwise(1.0)
        return F.least(F.lit(1.0), 4 * F.least(chi, runs, serial, words))

    return F.when(alphabet != "", F.transform(F.array(state), battery)[0])


def _candidates(text: Column) -> Column:
    """start, kind, end, reading, band and p of every string that could be a key; reading is a place in CANDIDATES."""
    fields = lambda reading: lambda at, match, _: F.struct(at.alias("start"), F.lit(3).alias("kind"), (at + F.length(match)).alias("end"), F.lit(reading).alias("reading"), match.alias("value"))
    found = F.concat(*[_matches(text, pattern, 0, fields(reading)) for reading, pattern in enumerate(CANDIDATES)])
    band = lambda x: sum((F.length(x["value"]) >= edge).cast("int") for edge in BANDS)
    tested = F.transform(found, lambda x: F.struct(x["start"], x["kind"], x["end"], x["reading"], band(x).alias("band"), randomness(x["value"]).alias("p")))
    return F.filter(tested, lambda x: x["p"].isNotNull())


def dismissal_levels(docs: DataFrame, false_discovery: float = 0.01) -> list[float]:
    """For each length band, the largest p-value at which a candidate is dismissed as not random.

    Benjamini and Hochberg's procedure over all candidates of ``docs`` keeps the
    expected share of random strings among those dismissed under
    ``false_discovery``.  P-values are rounded up to 20 steps a power of ten,
    so one small table holds their distribution.
    """
    text = F.col("text").cast("string")
    tested = docs.select(F.explode(_candidates(text)).alias("x")).select("x.band", F.floor(-20 * F.log10(F.greatest("x.p", F.lit(1e-30)))).alias("step"))
    steps = tested.groupBy("band", "step").count()
    up = Window.partitionBy("band").orderBy(F.desc("step"))
    steps = steps.select("band", F.pow(F.lit(10.0), -F.col("step") / 20).alias("p"), F.sum("count").over(up).alias("rank"), F.sum("count").over(Window.partitionBy("band")).alias("all"))
    found = dict(steps.where(F.col("p") <= false_discovery * F.col("rank") / F.col("all")).groupBy("band").agg(F.max("p")).collect())
    return [found.get(band, 0.0) for band in range(len(BANDS) + 1)]


def secret_spans(text: Column, levels: list[float]) -> Column:
    """The secrets in ``text`` as an array of (start, kind, end), in this order; kind is a place in KINDS.

    Positions count code points, and the end is exclusive.  Known forms are:

    * assign: a password, token, secret or API key with a value of 8 or more characters
    * access: a cloud access key of 16 or more characters
    * hex: 32 or more lower-case hexadecimal digits

    A random string is one that ``levels`` does not dismiss and that neither a
    known form nor a random string of a likelier reading overlaps.  A null text
    has no spans.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    known = F.concat(_spans(text, ASSIGN, 0, 1, 8), _spans(text, ACCESS, 1), _spans(text, HEX, 2))
    level = F.array(*map(F.lit, levels))
    both = F.struct(known.alias("known"), _candidates(text).alias("tested"))

    def add(reading: int, x: Column) -> Column:
        kept = F.filter(x["tested"], lambda c: (c["reading"] == reading) & (c["p"] > F.element_at(level, c["band"] + 1)) & ~F.exists(x["known"], lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
        return F.struct(F.concat(x["known"], F.transform(kept, lambda c: F.struct(c["start"], c["kind"], c["end"]))).alias("known"), x["tested"].alias("tested"))

    step = lambda reading: lambda x: add(reading, x)
    found = F.array(both)
    for reading in range(len(CANDIDATES)):
        found = F.transform(found, step(reading))
    return F.array_sort(found[0]["known"])


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with ``mark`` in place of every span; overlapping spans become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text_spans = F.struct(text.alias("text"), spans.alias("spans"))

    def cut(x: Column) -> Column:
        walked = F.aggregate(
            x["spans"],
            start,
            lambda acc, s: F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], x["text"].substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).alias("out"),
            ),
        )
        return F.concat(walked["out"], x["text"].substr(walked["at"] + 1, F.length(x["text"])))

    return F.when(F.size(spans) > 0, F.transform(F.array(text_spans), cut)[0]).otherwise(text)
