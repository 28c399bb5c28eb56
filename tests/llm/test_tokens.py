"""Token files, packing, and the streaming transducer against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparklens.llm import packing, token_files, transducer
from sparklens.llm.store import WorkFolder
from sparklens.llm.tokens import PieceEncoder, tokenizer_json

PARTS = ["a", "b", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "1", "23", "!", "--", "'s", "'ll", "'", "the", " the", "日本", "　", "<|endoftext|>", "🙂", "\x1c", "=", "ing", ".", ","]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_json())


@pytest.fixture(scope="module")
def vocabulary():
    return transducer.Vocabulary(tokenizer_json())


def expected(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def random_texts(n):
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS[: rng.randint(2, len(PARTS))], k=rng.randint(0, 40))) for _ in range(n)]


def test_piece_encoder_equals_the_library(library):
    texts = random_texts(1500)
    found = PieceEncoder(tokenizer_json()).encode([*texts, None])
    assert [np.frombuffer(x, np.uint32).tolist() for x in found] == [expected(library, t) for t in [*texts, None]]


@pytest.mark.parametrize("block", [9, 17, 1 << 16])
def test_stream_equals_the_library_for_any_block(library, vocabulary, monkeypatch, block):
    monkeypatch.setattr(transducer, "BLOCK", block)
    encoder, decoder = transducer.Encoder(vocabulary), transducer.Decoder(vocabulary)
    for text in random_texts(700):
        ids = np.frombuffer(b"".join(encoder.encode(text)), np.int32).tolist()
        assert ids == expected(library, text), text
        assert decoder.feed(ids) + decoder.finish() == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("unit", ["a", "the", "=", " ", "\n", "1", "日", "etaoin"])
def test_units_longer_than_the_window(library, vocabulary, monkeypatch, unit):
    monkeypatch.setattr(transducer, "BLOCK", 64)
    encoder = transducer.Encoder(vocabulary)
    for text in (unit * 5000, unit * 5000 + "q"):
        assert np.frombuffer(b"".join(encoder.encode(text)), np.int32).tolist() == expected(library, text)


def test_decoder_waits_for_whole_characters(library, vocabulary):
    decoder, text = transducer.Decoder(vocabulary), "🙂日"
    parts = [decoder.feed([i]) for i in expected(library, text)]
    assert "".join(parts) + decoder.finish() == text and "" in parts


def test_round_trip_of_odd_documents(library, odd_docs, no_docs):
    tokens = transducer.encode_documents(odd_docs, tokenizer_json())
    rows = transducer.decode_documents(tokens.withColumn("n", F.size("tokens")), tokenizer_json()).collect()
    texts = [r["text"] or "" for r in odd_docs.collect()]
    assert sorted(r["decoded"] for r in rows) == sorted(texts)
    assert sorted(r["n"] for r in rows) == sorted(len(expected(library, t)) for t in texts)
    assert transducer.encode_documents(no_docs, tokenizer_json()).count() == 0


def test_token_files_hold_all_ids_in_order(spark, library, odd_docs, no_docs):
    path = WorkFolder(spark, "tokens").path
    token_files.write_token_files(odd_docs, f"{path}/a", tokenizer_json(), shards=3)
    rows = token_files.read_token_files(spark, f"{path}/a").orderBy("start").collect()
    docs = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] is not None, r["text"] or "") for r in odd_docs.collect()))
    assert [r["tokens"] for r in rows] == [[*expected(library, d[3]), 0] for d in docs]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]
    sums = {(r["start"], r["ids_crc32"]) for r in token_files.token_checksums(token_files.read_token_files(spark, f"{path}/a")).collect()}
    assert sums == {(r["start"], zlib.crc32(np.array(r["tokens"], np.uint32).tobytes())) for r in rows}
    token_files.write_token_files(no_docs, f"{path}/b", tokenizer_json())
    assert token_files.read_token_files(spark, f"{path}/b").count() == 0


def test_packing_loses_no_id_and_needs_no_padding(library, odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, tokenizer_json(), tiers=(64, 128, 256), windows_per_step=8).collect()
    sequences: dict = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["sequence_length"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1].tolist()]
        size = sum(p[1] for p in pieces)
        assert size == pieces[0][2] <= 256 and size & (size - 1) == 0
    want = sum(len(expected(library, r["text"])) + 1 for r in odd_docs.collect())
    assert sum(r["length"] for r in rows) == want
    long = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == 10)
    assert np.frombuffer(b"".join(x for _, x in long), np.uint32).tolist() == [*expected(library, "a b c " * 20_000), 0]
    assert packing.pack_documents(no_docs, tokenizer_json()).count() == 0


def test_step_groups_share_the_work():
    windows = [[(0, 0, n)] * (256 // n) for n in (256, 128, 64, 32, 16) * 8]
    groups = packing.step_groups(windows, 4)
    work = [sum(sum(n * n for _, _, n in w) for w, g in zip(windows, groups) if g == k) for k in range(4)]
    assert max(work) < 1.1 * min(work) and sorted(map(groups.count, range(4))) == [10] * 4
