"""Token ids, token files and packing against the library's own encoding of whole texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stylepulse.llm.huffman import HuffmanCode, code_lengths
from stylepulse.llm.packing import pack_documents, plan_sequences
from stylepulse.llm.token_files import read_token_files, write_token_files
from stylepulse.llm.tokens import default_vocabulary, text_encoder


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library_whatever_the_spacing(library):
    rng = random.Random(1)
    bits = ["a", "b", " ", "  ", "\n", "\t", "é", " ", " ", "\x85", "\x1c", "don't", "12", "<|endoftext|>", "“", "中", "🙂", "\r\n", "　"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 12))) for _ in range(5000)] + [None, ""]
    for text, ids in zip(texts, text_encoder(default_vocabulary()).encode(texts), strict=True):
        assert ids.tolist() == library(text), repr(text)


@pytest.mark.parametrize("symbols, n", [(1, 5), (2, 9), (300, 4000), (40_000, 90_000)])
def test_huffman_round_trip(symbols, n):
    rng = np.random.default_rng(symbols)
    ids = np.minimum((rng.pareto(1, n) * 3).astype(int), symbols - 1)
    lengths = code_lengths(np.bincount(ids))
    assert lengths.max() <= 16
    assert (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    sizes = np.diff(np.sort(np.concatenate([[0, n], rng.integers(0, n, 50)])))
    code = HuffmanCode(lengths)
    assert (code.decode(*code.encode(ids, sizes), sizes) == ids).all()


def test_token_files_hold_every_document_in_order(odd_docs, no_docs, spark, library):
    got = read_token_files(spark, write_token_files(odd_docs, default_vocabulary(), 2)).orderBy("start").collect()
    expected = [library(r["text"]) + [2] for r in sorted(odd_docs.collect(), key=lambda r: r["doc_id"])]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == expected
    assert [r["start"] for r in got] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["n_tokens"] * 4 == len(r["ids"]) for r in got)
    assert read_token_files(spark, write_token_files(no_docs, default_vocabulary(), 2)).count() == 0


def test_plan_places_every_piece_once():
    rng = random.Random(4)
    for _ in range(200):
        capacity = rng.choice([10, 50, 2048])
        counts = {rng.randint(1, capacity): rng.choice([1, 2, 40]) for _ in range(rng.randint(0, 90))}
        placed: dict[int, int] = {}
        for times, filling in plan_sequences(counts, capacity):
            assert times > 0 and sum(n * k for n, k in filling) <= capacity
            for n, k in filling:
                placed[n] = placed.get(n, 0) + times * k
        assert placed == counts


def test_plan_needs_no_more_sequences_than_pairs_allow():
    # Six pieces over half the capacity need a sequence each; the others fit beside them.
    assert sum(times for times, _ in plan_sequences({60: 6, 40: 6}, 100)) == 6
    assert sum(times for times, _ in plan_sequences({34: 3, 33: 2}, 100)) == 2


def test_packed_pieces_rebuild_the_documents(odd_docs, no_docs, library):
    rows = pack_documents(odd_docs.dropDuplicates(["doc_id"]), default_vocabulary(), 0, 512).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["length"] * 4 == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(r["ids"])
    assert max(ends.values()) <= 512
    for doc in odd_docs.dropDuplicates(["doc_id"]).collect():
        own = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == library(doc["text"]) + [0]
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own[:-1]]]).tolist()
        assert all(r["length"] == 512 for r in own[1:])
    assert pack_documents(no_docs, default_vocabulary()).count() == 0
