"""One job per operator: ``(spark, tables_dir) -> DataFrame`` over whole tables.

The folder holds ``documents.parquet`` (doc_id, text, lang, source) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import credentials, kneser_ney, langid, lines, neighbours, packing, pivot_index, simhash, token_files, transducer
from .store import WorkFolder
from .tokens import tokenizer_json
from .vectors import usable


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files and return place, length and checksum as read back."""
    path = f"{WorkFolder(spark, 'token-files').path}/tokens"
    token_files.write_token_files(_documents(spark, tables_dir), path, tokenizer_json())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into training sequences of up to 1024 ids; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), tokenizer_json())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages, and how many were dropped."""
    return lines.drop_boilerplate(_documents(spark, tables_dir)).select("doc_id", "source", "text", "lines_dropped")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    docs = _documents(spark, tables_dir)
    found = docs.select("doc_id", credentials.secret_spans(F.col("text"), credentials.dismissal_levels(docs)).alias("found"))
    names = F.array(*map(F.lit, credentials.KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    known = F.filter("found", lambda x: x["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def stream_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as a stream and decode it again; digests of the ids and of the decoded text."""
    definition = tokenizer_json()
    tokens = transducer.encode_documents(_documents(spark, tables_dir), definition)
    digest = F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256)
    decoded = transducer.decode_documents(tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "tokens"), definition)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a word-pair model learned from four fifths of them; the rest are held out."""
    docs, held_out = _documents(spark, tables_dir), langid.fold(F.col("doc_id"), 5) == 1
    model = kneser_ney.train(docs.where(~held_out))
    scored = kneser_ney.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document after learning from three quarters of them; the rest are held out."""
    docs, held_out = _documents(spark, tables_dir), langid.fold(F.col("doc_id"), 4) == 2
    keys = langid.vocabulary_keys()
    languages, shares = langid.fit_languages(docs.where(~held_out), keys)
    return langid.identify(docs, keys, languages, shares).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))


def graph_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth one, by greedy search in a neighbour graph."""
    return neighbours.approximate_neighbours(_vectors(spark, tables_dir), F.col("vec_id") % 20 == 0, k=20)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, exactly, after rounding down to steps of 1/1024."""
    vectors = _vectors(spark, tables_dir).where(usable(F.col("vector")))
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * 1024))
    return pivot_index.top_products(vectors.select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0, k=10)
