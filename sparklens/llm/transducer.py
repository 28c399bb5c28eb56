"""Byte-pair encoding and decoding as streams with constant memory."""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .tokens import kept_in_worker, piece_text, text_groups, text_pieces

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: What can follow inside a unit that has begun.
RUNS = tuple(regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+"))
BLOCK = 1 << 16


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Merges, token bytes and the sufficient lookahead of a byte-level merge list."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        characters = byte_characters()
        of_character = {c: b for b, c in enumerate(characters)}
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.text = {i: bytes(map(of_character.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        self.text |= {i: t.encode() for t, i in self.special.items()}
        self.single = [ids[c] for c in characters]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.made = {merged: (rank, left, right) for (left, right), (rank, merged) in self.merges.items()}
        self.of_text = {self.text[i]: i for i in [*self.single, *self.made]}
        self.longest: dict[bytes, int] = {}
        for text in self.of_text:
            self.longest[text[:2]] = max(self.longest.get(text[:2], 1), len(text))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Bytes after the end of a token that can still change it.

        A merge across a token's end can only be kept from happening by an
        earlier merge across the end of its right part, and so on.  Ranks fall
        along such a chain, so one pass over the merges in order finds the
        longest: ``crossing[t]`` is the reach of the merges so far that have t
        on their left, ``reach[t]`` that of those which its parts had before.
        """
        crossing: dict[int, int] = {}
        inner: dict[int, int] = {}
        reach = lambda t: max(crossing.get(t, 0), inner.get(t, 0))
        for (left, right), (_, merged) in self.merges.items():
            after = reach(right)
            crossing[left] = max(crossing.get(left, 0), len(self.text[right]) + after)
            inner[merged] = max(inner.get(merged, 0), after)
        return max([0, *crossing.values()])

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbours stay apart, so that merging their bytes gives them back.

        The merges that made them are undone, the latest first.  A merge across
        the border that came before the one just undone would have won.
        """
        until, strict = len(self.merges), True
        while True:
            crossing = self.merges.get((left, right))
            if crossing and (crossing[0] < until or not strict and crossing[0] == until):
                return False
            before, after = self.made.get(left), self.made.get(right)
            if before and (not after or before[0] > after[0]):
                until, strict, left = before[0], True, before[2]
            elif after:  # equal merges go from the left, so the one across the border is first
                until, strict, right = after[0], False, after[1]
            else:
                return True

    def merge(self, unit: bytes) -> list[int]:
        """The tokens of ``unit``.

        They are the one way to cut it into tokens of which all neighbours stay
        apart.  The longest token is tried first at every place, and places from
        which no token leads on are not entered again.
        """
        tokens: list[int] = []
        closed: set[int] = set()
        at, size, end = 0, self.longest.get(unit[:2], 1), len(unit)
        while at < end:
            for length in range(min(size, end - at), 0, -1):
                token = self.of_text.get(unit[at : at + length])
                if token is None or at + length in closed:
                    continue
                if tokens:
                    pair = tokens[-1], token
                    apart = self.pairs.get(pair)
                    if apart is None:
                        apart = self.pairs[pair] = self._apart(*pair)
                    if not apart:
                        continue
                tokens.append(token)
                at += length
                size = self.longest.get(unit[at : at + 2], 1)
                break
            else:
                closed.add(at)
                size = len(self.text[tokens.pop()])
                at -= size
                size -= 1
        return tokens


class _Pieces(dict):
    """Tokens, as bytes of 32-bit integers, of the pieces of texts; a new one is encoded when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        text = piece_text(piece)
        if text is None:
            raise KeyError(piece)
        tokens = self._encode(text)
        if len(piece) <= 64:
            self[piece] = tokens
        return tokens


class Encoder:
    """Takes a text in blocks and gives out its tokens once no later text can change them.

    Tokens come as bytes of 32-bit integers.  At most about a block of text and
    the lookahead are held, whatever the length of the text or of a unit in it.
    Strings of special tokens are ordinary text here; see ``encode``.
    """

    def __init__(self, vocabulary: Vocabulary, max_known: int = 300_000):
        self.vocabulary, self._max = vocabulary, max_known
        self._known = _Pieces(self._units)
        self._window = 4 * vocabulary.lookahead + 1024
        self._text = ""
        self._run: regex.Pattern | None = None
        self._tail = b""

    def _units(self, text: str) -> bytes:
        return array("i", [t for unit in SPLIT.findall(text) for t in self._unit(unit.encode())]).tobytes()

    def _unit(self, unit: bytes) -> list[int]:
        if len(unit) <= self._window:
            return self.vocabulary.merge(unit)
        self._tail = unit
        return [*self._stable(), *self._end_run()]

    def _stable(self) -> list[int]:
        """Tokens of an open unit that end at least the lookahead before what is known of it."""
        out = []
        while len(self._tail) > self._window:
            used = 0
            for token in self.vocabulary.merge(self._tail[: self._window]):
                size = len(self.vocabulary.text[token])
                if used + size + self.vocabulary.lookahead > self._window:
                    break
                used += size
                out.append(token)
            self._tail = self._tail[used:]
        return out

    def _end_run(self) -> list[int]:
        tail, self._tail, self._run = self._tail, b"", None
        return self.vocabulary.merge(tail)

    def _words(self, text: str) -> bytes:
        """Tokens of a text that ends where a unit ends."""
        if len(self._known) > self._max:
            self._known.clear()
        head, *parts = text_pieces(text)
        try:
            return self._units(head) + b"".join(map(self._known.__getitem__, parts))
        except KeyError:
            return self._units(text)

    def feed(self, text: str) -> bytes:
        """Add ``text`` and give out the tokens that are certain by now."""
        self._text += text
        out = self._continue(False) if self._run else b""
        if self._run:
            return out
        cut = self._text.rfind(" ", 1, -1)
        while cut > 0 and self._text[cut + 1].isspace():
            cut = self._text.rfind(" ", 1, cut)
        if cut > 0:
            out += self._words(self._text[:cut])
            self._text = self._text[cut:]
        return out + self._open() if len(self._text) > 2 * BLOCK else out

    def _open(self) -> bytes:
        """Give out what is certain of a long text without a place to cut; its last unit may stay open."""
        at, tokens = 0, []
        for unit in SPLIT.finditer(self._text):
            if unit.end() > len(self._text) - 4:
                break
            tokens += self._unit(unit[0].encode())
            at = unit.end()
        self._text = self._text[at:]
        out = array("i", tokens).tobytes()
        if unit.end() - at > BLOCK:
            self._run = next(r for r in RUNS if r.match(self._text[1]))
            self._tail, self._text = self._text[:1].encode(), self._text[1:]
            out += self._continue(False)
        return out

    def _continue(self, last: bool) -> bytes:
        """Move the rest of an open unit to the merge window; white space keeps its last character back."""
        found = self._run.match(self._text)
        end = found.end() if found else 0
        ended = last or end < len(self._text)
        if self._run is RUNS[3] and not (last and end == len(self._text)):
            end = max(0, end - 1)
        self._tail += self._text[:end].encode()
        self._text = self._text[end:]
        tokens = self._stable()
        if ended:
            tokens += self._end_run()
        return array("i", tokens).tobytes()

    def finish(self) -> bytes:
        """Give out the remaining tokens and make ready for another text."""
        out = self._continue(True) if self._run else b""
        text, self._text = self._text, ""
        return out + self._words(text)

    def encode(self, text: str) -> Iterator[bytes]:
        """The tokens of a whole text, with special tokens where their strings stand."""
        special = self.vocabulary.special
        parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if any(s in text for s in special) else [text]
        for part in parts:
            if part in special:
                yield array("i", [special[part]]).tobytes()
            elif part:
                for at in range(0, len(part), BLOCK):
                    yield self.feed(part[at : at + BLOCK])
                yield self.finish()


class Decoder:
    """Turns tokens into text as they come; a character is given out when its last byte is there."""

    def __init__(self, vocabulary: Vocabulary):
        self._text = vocabulary.text
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: Iterable[int]) -> str:
        return self._state.decode(b"".join(map(self._text.__getitem__, tokens)))

    def finish(self) -> str:
        rest = self._state.decode(b"", True)
        self._state.reset()
        return rest


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id and tokens (array<int>) of every row of ``docs`` (doc_id, text).

    A null text is an empty one and has no tokens.  Repeated rows and null ids
    are kept, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(("encoder", hash(shared.value)), lambda: Encoder(Vocabulary(shared.value)))
        for group in text_groups(batches):
            tokens = [b"".join(encoder.encode(t or "")) for t in group.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, tokens)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(tokens), np.int32)))
            yield pa.RecordBatch.from_arrays([group.column("doc_id"), lists], names=["doc_id", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, tokens array<int>")


def decode_documents(tokens: DataFrame, definition: str) -> DataFrame:
    """``tokens`` with the column ``tokens`` (array<int>) replaced by the text it stands for, ``decoded``.

    Null or no tokens give an empty text.  All other columns are kept.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(definition)
    others = [f for f in tokens.schema if f.name != "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = kept_in_worker(("decoder", hash(shared.value)), lambda: Decoder(Vocabulary(shared.value)))
        for batch in batches:
            lists = batch.column("tokens")
            texts = [decoder.feed(lists[i].values.to_numpy().tolist() if lists[i].is_valid else ()) + decoder.finish() for i in range(len(lists))]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in others], pa.array(texts, pa.string())], names=[*[f.name for f in others], "decoded"])

    return tokens.mapInArrow(run, StructType([*others, StructField("decoded", StringType())]))
