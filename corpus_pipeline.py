"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on, with the same columns; the last returns packed pieces.
``run`` writes every stage's result to the shared folder and reads it again, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.llm import credentials, langid, lines, packing, simhash
from sparklens.llm.store import WorkFolder
from sparklens.llm.tokens import tokenizer_json


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text, and its length in n_chars where there is such a column."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the languages of the labelled ones.

    Texts that are null or have no letter go, and so do those whose words are far
    less probable than in the labelled documents of the nearest language.  Without any label, all others stay.
    """
    keys = langid.vocabulary_keys()
    languages, shares = langid.fit_languages(docs, keys)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])  # none of them can clash with the result's columns
    whole = docs.select(others.alias("document"), "text")
    found = langid.identify(whole, keys, languages, shares, keep=["document", "text"], usual=langid.usual_rates(docs, keys, languages))
    known = found.where((F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") >= 0.5))
    return known.select(*["text" if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many pages; every document stays."""
    cleaned = lines.drop_boilerplate(docs, host="source")
    return _with_text(cleaned, F.col("text")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id if there is any."""
    return simhash.one_of_each(docs, words=3, max_distance=2)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every credential; every document stays."""
    levels = credentials.dismissal_levels(docs)
    return _with_text(docs, credentials.redact(F.col("text"), credentials.secret_spans(F.col("text"), levels)))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    folder = WorkFolder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = folder.save(stage(spark, docs, tables_dir), name)
    return docs
