"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .components import connected_components
from .store import WorkFolder
from .tokens import text_groups

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BITS = 64
SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of ``text``: a bit is 1 if it is set in over half the hashes of its word shingles."""
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int, whole: bool = False) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row; a text that is null or has no word gets 0.

    With ``whole``, a column ``document`` carries the row itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            texts = group.column("text").cast(pa.binary()).to_pylist()
            codes = pa.array([fingerprint(t or b"", words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), codes, *group.columns[2:]], names=["doc_id", "fingerprint", *group.schema.names[2:]])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *([F.struct("*").alias("document")] if whole else []))
    schema = StructType([StructField("doc_id", LongType()), StructField("fingerprint", LongType()), *rows.schema.fields[2:]])
    return rows.mapInArrow(run, schema)


class BKTree:
    """Codes under their Hamming distance; each child's key is its distance to the parent."""

    def __init__(self, code: int):
        self.root: tuple[int, dict] = (code, {})

    def add(self, code: int) -> None:
        node = self.root
        while distance := (node[0] ^ code).bit_count():
            node = node[1].setdefault(distance, (code, {}))

    def within(self, code: int, radius: int) -> Iterator[int]:
        """Codes at most ``radius`` bits away; only edges that can lead to one are followed."""
        waiting = [self.root]
        while waiting:
            other, children = waiting.pop()
            distance = (other ^ code).bit_count()
            if distance <= radius:
                yield other
            for key in range(max(1, distance - radius), distance + radius + 1):
                if key in children:
                    waiting.append(children[key])


def _tree_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the codes within ``radius`` of each other, one fewer than the codes of a group."""
    tree, parent, links = BKTree(codes[0]), {codes[0]: codes[0]}, []

    def find(code: int) -> int:
        while parent[code] != code:
            parent[code] = code = parent[parent[code]]
        return code

    for code in codes[1:]:
        parent[code] = code
        for other in tree.within(code, radius):
            if (a := find(code)) != (b := find(other)):
                parent[a] = b
                links.append((code, other))
        tree.add(code)
    return links


def near_links(codes: DataFrame, folder: WorkFolder, max_distance: int, max_tree: int = 2000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    The 64 bits are cut into ``max_distance + 1`` blocks.  Two near codes agree
    in one of them, so a tree is built for each block value and asked only for
    the codes that share it.  Codes that share a value with over ``max_tree``
    others are linked without a tree, see ``_meeting_links``.
    """
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    blocks = [(lo, ((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])]
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit(mask)).alias("value")) for i, (lo, mask) in enumerate(blocks)])
    rows = codes.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = rows.groupBy("block", "value").count().where(F.col("count") > 1)
    rows = folder.save(rows.join(sizes, ["block", "value"]), "blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def links() -> pa.RecordBatch:
            found = _tree_links([m & (2**64 - 1) for m in members], max_distance)
            signed = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(signed[:, 0]), pa.array(signed[:, 1])], names=["a", "b"])

        for batch in batches:
            for block, value, code in zip(*(batch.column(c).to_pylist() for c in ("block", "value", "fingerprint"))):
                if (block, value) != key:
                    if len(members) > 1:
                        yield links()
                    key, members = (block, value), []
                members.append(code)
        if len(members) > 1:
            yield links()

    small = rows.where(F.col("count") <= max_tree).repartition("block", "value").sortWithinPartitions("block", "value", "fingerprint")
    found = small.select("block", "value", "fingerprint").mapInArrow(search, "a long, b long")
    large = rows.where(F.col("count") > max_tree).select("fingerprint").distinct()
    return found.union(_meeting_links(large, max_distance))


def _meeting_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """The same links without trees, in time proportional to the codes, for block values that hold very many.

    Each code is sent to every code within half the distance, rounded up.  Codes
    that meet are joined to the smallest of them, and links over ``max_distance``
    bits can't arise when the distance is even.
    """
    half, odd = divmod(max_distance, 2)
    flips = [0] + [sum(1 << b for b in c) for n in range(1, half + 1) for c in combinations(range(BITS), n)]
    signed = np.array(flips, np.uint64).view(np.int64).tolist()
    spots = codes.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("spot"))
    if odd:  # one of the two moves a bit further
        step = F.explode(F.array(F.lit(0), *[F.lit(int(np.int64(np.uint64(1 << b).view(np.int64)))) for b in range(BITS)])).alias("flip")
        further = spots.select("fingerprint", "spot", step).select(F.col("fingerprint").alias("b"), F.col("spot").bitwiseXOR(F.col("flip")).alias("spot")).distinct()
        return spots.join(further, "spot").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()
    first = spots.groupBy("spot").agg(F.min("fingerprint").alias("a"))
    return spots.join(first, "spot").where("fingerprint <> a").select("a", F.col("fingerprint").alias("b")).distinct()


def _groups(prints: DataFrame, folder: WorkFolder, max_distance: int) -> DataFrame:
    """fingerprint, its smallest doc_id, and ``component``, which all fingerprints share that links connect."""
    codes = folder.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(near_links(codes, folder, max_distance), folder)
    codes = codes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return folder.save(codes.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "grouped")


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; component_id is the smallest doc_id that links lead
    to, the document's own included.  Texts that are null or have no word share
    fingerprint zero and are linked like any others.  Repeated rows stay, each
    with the same result.  A null doc_id keeps its fingerprint and never names
    a component unless no other does.  Other columns are ignored.
    """
    folder = WorkFolder(docs.sparkSession, "simhash")
    prints = folder.save(fingerprints(docs, words), "fingerprints")
    codes = _groups(prints, folder, max_distance)
    smallest = codes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = codes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """One whole row of ``docs`` for each group of near copies, see ``near_duplicates``.

    The row with the smallest doc_id stays; rows without one come last.  Groups
    follow from texts alone: unlike texts stay even if they share an id or have
    none.  All texts without a word are one group.  An empty table stays empty.
    """
    folder = WorkFolder(docs.sparkSession, "near-copies")
    rows = folder.save(fingerprints(docs, words, whole=True), "rows")
    groups = _groups(rows, folder, max_distance).select("fingerprint", "component")
    first = F.min_by("document", F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint"))
    return rows.join(groups, "fingerprint").groupBy("component").agg(first.alias("document")).select("document.*")
