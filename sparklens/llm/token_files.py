"""Token ids of documents in ORC files.

ORC stores the id lists with integer run-length encoding, in stripes that
tasks read in parallel.  Row indexes and a Bloom filter on ``doc_id`` let a
reader skip the stripes that can't hold the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import PieceEncoder, text_groups

END = np.zeros(1, np.uint32).tobytes()
FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, definition: str, shards: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path`` in ascending doc_id order.

    Each document ends with id 0.  A null text is an empty one, so it has that
    id alone.  Rows that repeat a doc_id are all kept, in the order of their
    texts; null ids come first.  Other columns are ignored, and an empty table
    gives a folder without rows.  ``shards`` is the number of files, by default
    Spark's number of shuffle partitions.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    count = [shards] if shards else []
    rows = rows.repartitionByRange(*count, F.col("doc_id").asc_nulls_first()).sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = PieceEncoder.of_worker(shared.value), TaskContext.get().partitionId(), 0
        for group in text_groups(batches):
            ids = [x + END for x in encoder.encode(group.column("text").to_pylist())]
            counts = np.array([len(x) // 4 for x in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [group.column("doc_id"), pa.array(np.full(len(ids), shard, np.int32)), pa.array(start + offsets[:-1]), pa.array(counts), tokens],
                names=["doc_id", "shard", "shard_start", "n_tokens", "tokens"],
            )
            start += int(offsets[-1])

    writer = rows.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd")
    for key, value in {"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20)}.items():
        writer = writer.option(key, value)
    writer.orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in ``path``: doc_id, start, n_tokens and tokens.

    ``start`` counts the ids of all documents before this one.  Filters on
    doc_id reach the ORC reader.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one row per file
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_base"))
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("shard_base") + F.col("shard_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of rows with ``tokens``, counted and summed from the ids themselves."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ends = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy().view(np.uint8))
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "tokens").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
