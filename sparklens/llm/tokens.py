"""Token ids of whole texts, by the ``tokenizers`` library."""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many characters, to bound a task's memory.
GROUP_CHARS = 4_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"
T = TypeVar("T")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition in ``path``, or the standard file in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def text_groups(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose texts have about GROUP_CHARS bytes together, one row at least."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_pylist()
        first, total = 0, 0
        for row, size in enumerate(sizes):
            if total and total + size > GROUP_CHARS:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        if first < len(sizes):
            yield batch.slice(first)


def kept_in_worker(key: object, make: Callable[[], T]) -> T:
    """The object that ``make`` gave in this Python worker for ``key``; Spark reuses a worker for many tasks."""
    state = vars(sys.modules.setdefault("_sparklens_worker", ModuleType("_sparklens_worker")))
    if key not in state:
        state[key] = make()
    return state[key]


def text_pieces(text: str) -> list[str]:
    """``text`` cut at every space, which is left out, and before every line feed, which is kept."""
    return text.replace("\n", " \n").split(" ")


def piece_text(piece: str) -> str | None:
    """What a piece after the first stands for; None if more white space follows, since that belongs together."""
    if piece[:1] == "\n":
        return piece if piece[1:] and not piece[1].isspace() else None
    return " " + piece if piece and not piece[0].isspace() else None


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    The split pattern of byte-level vocabularies always starts a new unit at
    white space that a visible character follows.  So a text can be cut there, and
    each different piece goes through the tokenizer once, many of them at a
    time.  Texts with other white space after a space, or with the string of a
    special token, are encoded whole.
    """

    def __init__(self, definition: str, max_pieces: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [*map(len, vocabulary)]  # one character stands for each byte
        self._known: dict[str, bytes] = {}
        self._max = max_pieces
        self._marks = dict(zip(".,", self._encode([".", ","])))

    @classmethod
    def of_worker(cls, definition: str) -> PieceEncoder:
        """The encoder of this Python worker, with the pieces that earlier tasks met."""
        return kept_in_worker((cls.__name__, hash(definition)), lambda: cls(definition))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _learn(self, pieces: dict[str, str]) -> None:
        """Encode new pieces as one text, and cut its ids at the pieces' ends."""
        names = list(pieces)
        for at in range(0, len(names), 2000):
            some = names[at : at + 2000]
            texts = [pieces[p] for p in some]
            ids = self._encode(["".join(texts)])[0]
            ends = np.cumsum([len(t.encode()) for t in texts])
            cuts = 4 * np.searchsorted(np.cumsum(self._bytes[np.frombuffer(ids, np.uint32)]), ends, "left") + 4
            self._known.update((p, ids[a:b]) for p, a, b in zip(some, [0, *cuts.tolist()], cuts.tolist()))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is an empty text."""
        if len(self._known) > self._max:
            self._known.clear()
        known, rows, new = self._known, [], set()
        for text in texts:
            if not text or any(s in text for s in self._special):
                rows.append((text or "", None, None))
                continue
            head, *parts = text_pieces(text)
            found = [*map(known.get, parts)]
            if None in found:
                new.update([p for p, ids in zip(parts, found) if ids is None])
            rows.append((head, parts, found))
        ended = [p for p in new if p[-1:] in self._marks and p[-2:-1].isalnum()]  # a mark after a word is a unit of its own
        new.difference_update(ended)
        new.update(base for p in ended if (base := p[:-1]) not in known)
        self._learn({p: t for p in new if (t := piece_text(p))})
        known.update((p, known[p[:-1]] + self._marks[p[-1]]) for p in ended if p[:-1] in known)
        out = []
        for text, (head, parts, found), ids in zip(texts, rows, self._encode([r[0] for r in rows])):
            if parts:
                try:
                    ids += b"".join([x or known[p] for x, p in zip(found, parts)])
                except KeyError:  # white space that belongs together was cut
                    ids = self._encode([text])[0]
            out.append(ids)
        return out
