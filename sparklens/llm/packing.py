"""Training sequences packed over several context sizes."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import PieceEncoder, text_groups

TIERS = (256, 512, 1024)
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_length long, step_group long"


class Packer:
    """Packs a stream of documents into sequences whose lengths are the tiers.

    A document first fills whole windows of the largest tier.  What is left of
    it is routed to the smallest tier that holds it.  Windows are then closed
    from the largest tier down: the longest open piece starts a window, and the
    longest shorter pieces that fit, from any tier below, fill its gap.  When
    none fits, one is cut, so every window is full.  What remains at the end is
    too little for the smallest tier and goes to windows of powers of two.
    """

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = sorted(tiers)
        self.open: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
        self.waiting = 0

    def add(self, document: int, length: int) -> Iterator[list[tuple[int, int, int]]]:
        """Take a document in; yields the windows that it fills alone, as lists of (document, start, length)."""
        top = self.tiers[-1]
        whole = length - length % top
        for start in range(0, whole, top):
            yield [(document, start, top)]
        if length > whole:
            insort(self.open, (length - whole, document, whole))
            self.waiting += length - whole

    def _fill(self, size: int) -> list[tuple[int, int, int]]:
        """A full window of ``size``, the longest pieces first."""
        window, gap = [], size
        while gap:
            at = bisect_right(self.open, (gap, float("inf"), 0)) - 1
            length, document, start = self.open.pop(max(at, 0))
            if length > gap:  # none fits: the shortest one is cut
                insort(self.open, (length - gap, document, start + gap))
                length = gap
            window.append((document, start, length))
            gap -= length
        self.waiting -= size
        return window

    def close(self) -> Iterator[list[tuple[int, int, int]]]:
        """Close windows over everything that waits, so that no piece stays open."""
        for below, size in zip([0, *self.tiers][::-1][1:], self.tiers[::-1]):
            while self.waiting >= size and self.open[-1][0] > below:
                yield self._fill(size)
        while self.waiting:
            size = min(self.tiers[-1], 1 << (self.waiting.bit_length() - 1))
            yield self._fill(size)


def step_groups(windows: list[list[tuple[int, int, int]]], groups: int) -> list[int]:
    """A group for each window, so that the groups' attention work is even.

    The work of a window is the sum of its pieces' squared lengths.  Windows are
    dealt in descending order of work, forwards and backwards in turn.
    """
    order = sorted(range(len(windows)), key=lambda i: -sum(n * n for _, _, n in windows[i]))
    out = [0] * len(windows)
    for place, i in enumerate(order):
        lap, at = divmod(place, groups)
        out[i] = at if lap % 2 == 0 else groups - 1 - at
    return out


def pack_documents(docs: DataFrame, definition: str, tiers: tuple[int, ...] = TIERS, block_tokens: int = 4_000_000, windows_per_step: int = 64) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of at most ``tiers[-1]`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id, offset (in the sequence), sequence_length and step_group.
    Tiers must be powers of two.  Each document ends with id 0; a null text is
    an empty one.  Rows that repeat a doc_id are packed as documents of their
    own, a null doc_id stays null, and other columns are ignored.

    Every task packs its own documents in blocks of about ``block_tokens`` ids,
    so nothing is shuffled and memory is bounded.  Sequences never need padding.
    Within a block, each step_group has about ``windows_per_step`` sequences.
    """
    if any(t & (t - 1) for t in tiers):
        raise ValueError("tiers must be powers of two")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = PieceEncoder.of_worker(shared.value), TaskContext.get().partitionId() << 40
        state = {"sequence": first, "step": first}

        def emit(names: list[int | None], ids: list[bytes]) -> Iterator[pa.RecordBatch]:
            packer, windows = Packer(tiers), []
            for i, x in enumerate(ids):
                windows += packer.add(i, len(x) // 4)
            windows += packer.close()
            groups = -(-len(windows) // windows_per_step)
            rows = []
            for window, group in zip(windows, step_groups(windows, groups)):
                offset, size = 0, sum(n for _, _, n in window)
                for i, start, n in window:
                    rows.append((names[i], start, n, ids[i][4 * start : 4 * (start + n)], len(ids[i]) // 4, state["sequence"], offset, size, state["step"] + group))
                    offset += n
                state["sequence"] += 1
            state["step"] += groups
            for at in range(0, len(rows), 10_000):
                columns = list(zip(*rows[at : at + 10_000]))
                types = [pa.binary() if i == 3 else pa.int64() for i in range(9)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in PIECE_SCHEMA.split(", ")])

        names: list[int | None] = []
        ids: list[bytes] = []
        waiting = 0
        for group in text_groups(batches):
            new = [x + b"\0\0\0\0" for x in encoder.encode(group.column("text").to_pylist())]
            names += group.column("doc_id").to_pylist()
            ids += new
            waiting += sum(map(len, new)) // 4
            if waiting >= block_tokens:
                yield from emit(names, ids)
                names, ids, waiting = [], [], 0
        if ids:
            yield from emit(names, ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECE_SCHEMA)
