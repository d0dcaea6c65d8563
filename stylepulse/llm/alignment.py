"""How the tokens of two vocabularies correspond, over a whole corpus.

Both tokenizers read the same bytes.  Wherever a token of each ends at the same
byte, a group of tokens ends, and every token of one side is linked with every
token of the other side in its group.

For each pair of ids that is ever linked, an inverted index lists the documents:
a compressed bitmap for each block of documents, and bit planes that hold how
often the pair is linked in each of them.  Bitmaps of batches are merged into
those of their block.  Blocks have no document in common, so the bits of a pair
add up to the number of documents that hold it.  The lists then take these counts
back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stylepulse.llm.tables import stored
from stylepulse.llm.tokens import text_encoder

#: Entries (a document and a pair) that a block holds before the next one starts, and its most documents.
BLOCK_ENTRIES, BLOCK_DOCS = 4_000_000, 1 << 16
#: Groups with more links than this are counted by different ids, so that a very long group needs no room for every link.
_WIDE_GROUP = 4096
_ROWS = 250
_DIGEST = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
_POSTING = {"pair": pa.int64(), "n_docs": pa.int32(), "docs": pa.binary(), "planes": pa.binary()}
_SQL = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}


def _written_bytes() -> dict[str, int]:
    """The byte behind each character in which a byte-level vocabulary writes its tokens: itself if printable, else from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Side:
    """A vocabulary: the bytes of each token, and its number as text before each separator."""

    def __init__(self, tokens: list[bytes], separators: str):
        self.bytes = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.numbers = [np.array([f"{i}{s}" for i in range(len(tokens))], object) for s in separators]


class Aligner:
    """Encodes texts with a byte-level BPE file (A) and a sentence piece model (B) and links their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self._encoder = text_encoder(byte_vocabulary, plain_marks=True)
        self._pieces = SentencePieceProcessor(model_file=piece_model)
        with open(byte_vocabulary, encoding="utf-8") as file:
            written = json.load(file)
        byte_of, ids = _written_bytes(), written["model"]["vocab"]
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self._a = _Side(tokens, ",|")
        n = self._pieces.get_piece_size()
        pieces = [self._pieces.id_to_piece(i) for i in range(n)]
        self._b = _Side([bytes([int(p[3:-1], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], ",;")

    def align(self, texts: list[str | None]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Of each text: its digest (see ``_DIGEST``), the linked pairs (``a << 24 | b``), and how often each is linked."""
        texts = [t or "" for t in texts]
        none = np.zeros(0, np.int64)
        for text, a, b in zip(texts, self._encoder.encode([f" {t}" for t in texts]), self._pieces.encode(texts, num_threads=1), strict=True):
            a, data = a.astype(np.int64), f" {text}".encode("utf-8", "replace")
            if not text or b"".join(map(self._b.bytes.__getitem__, b)) != data or b"".join(map(self._a.bytes.__getitem__, a.tolist())) != data:
                yield (0, 0, 0, 0, ""), none, none
                continue
            b = np.array(b, np.int64)
            ends_a, ends_b = np.cumsum(self._a.lengths[a]), np.cumsum(self._b.lengths[b])
            ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
            last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
            sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
            pairs, times = self._links(a, b, last_a + 1 - sizes_a, last_b + 1 - sizes_b, sizes_a, sizes_b)
            digest = self._written(a, b, last_a, last_b, sizes_a, sizes_b)
            yield (len(a), len(b), len(ends), int((sizes_a * sizes_b).sum()), digest), pairs, times

    @staticmethod
    def _links(a, b, first_a, first_b, sizes_a, sizes_b) -> tuple[np.ndarray, np.ndarray]:
        wide = np.flatnonzero(sizes_a * sizes_b > _WIDE_GROUP)
        times_a = sizes_b.copy()
        times_a[wide] = 0
        repeat = np.repeat(times_a, sizes_a)  # of each A token: the B tokens in its group
        within = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        pairs, times = [np.repeat(a, repeat) << 24 | b[np.repeat(np.repeat(first_b, sizes_a), repeat) + within]], [np.ones(repeat.sum(), np.int64)]
        for g in wide:
            ids_a, n_a = np.unique(a[first_a[g] : first_a[g] + sizes_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[first_b[g] : first_b[g] + sizes_b[g]], return_counts=True)
            pairs.append((ids_a[:, None] << 24 | ids_b).ravel())
            times.append(np.outer(n_a, n_b).ravel())
        return _merged(np.concatenate(pairs), np.concatenate(times))

    def _written(self, a, b, last_a, last_b, sizes_a, sizes_b) -> str:
        """SHA-256 of the groups: ``a1,a2|b1;a3|b2``."""
        words = np.empty(len(a) + len(b), object)
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)
        words[at_a], words[at_b] = self._a.numbers[0][a], self._b.numbers[0][b]
        words[at_a[last_a]], words[at_b[last_b]] = self._a.numbers[1][a[last_a]], self._b.numbers[1][b[last_b]]
        return hashlib.sha256("".join(words.tolist())[:-1].encode()).hexdigest()


@cache
def _aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their times."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
    return keys[first], np.add.reduceat(times[order], first) if len(keys) else times


def _binary(sizes: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes of each row start, and the bytes of all rows."""
    sizes = column.combine_chunks().to_pylist()
    return np.cumsum([0, *map(len, sizes)]), np.frombuffer(b"".join(sizes), np.uint8)


def pack_postings(keys: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """One row for each pair from sorted ``pair << 16 | document``: the documents, as a list of 16-bit numbers or a bitmap, whichever is shorter, and the planes.

    Bit ``i`` of plane ``j`` is bit ``j`` of the times, less one, that the pair is linked in its ``i``-th document.
    """
    pairs, doc = keys >> np.uint64(16), (keys & np.uint64(0xFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))[: len(pairs)]
    n = np.diff(np.append(first, len(pairs)))
    row = np.repeat(np.arange(len(n)), n)
    rank = np.arange(len(pairs)) - first[row]
    bitmap_size = doc[first + n - 1] // 8 + 1
    sizes = np.minimum(2 * n, bitmap_size)
    begin = np.cumsum(sizes) - sizes
    data = np.zeros(sizes.sum(), np.uint8)
    as_list = (sizes == 2 * n)[row]
    at = begin[row[as_list]] + 2 * rank[as_list]
    data[at], data[at + 1] = doc[as_list] & 0xFF, doc[as_list] >> 8
    bit = doc[~as_list]
    np.bitwise_or.at(data, begin[row[~as_list]] + bit // 8, (1 << bit % 8).astype(np.uint8))
    more = times - 1
    highest = np.maximum.reduceat(more, first) if len(first) else more
    n_planes = np.where(highest > 0, np.frexp(highest.astype(float))[1], 0)
    width = (n + 7) // 8
    begin = np.cumsum(n_planes * width) - n_planes * width
    planes = np.zeros((n_planes * width).sum(), np.uint8)
    for j in range(int(n_planes.max(initial=0))):
        some = np.flatnonzero(more >> j & 1)
        np.bitwise_or.at(planes, begin[row[some]] + j * width[row[some]] + rank[some] // 8, (1 << rank[some] % 8).astype(np.uint8))
    return {"pair": pa.array(pairs[first].astype(np.int64)), "n_docs": pa.array(n, pa.int32()), "docs": _binary(sizes, data), "planes": _binary(n_planes * width, planes)}


def unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, document and times of every entry, row by row."""
    n = postings["n_docs"].to_numpy().astype(np.int64)
    begin, data = _bytes_of(postings["docs"])
    row = np.repeat(np.arange(len(n)), n)
    rank = np.arange(len(row)) - (np.cumsum(n) - n)[row]
    as_list = np.diff(begin) == 2 * n
    doc = np.zeros(len(row), np.int64)
    at = begin[row] + 2 * rank
    listed = as_list[row]
    doc[listed] = data[at[listed]] + (data[at[listed] + 1].astype(np.int64) << 8)
    bitmaps = np.repeat(~as_list, np.diff(begin))
    bits = np.flatnonzero(np.unpackbits(np.where(bitmaps, data, 0), bitorder="little"))
    doc[~listed] = bits - 8 * begin[row[~listed]]
    times = np.ones(len(row), np.int64)
    start, planes = _bytes_of(postings["planes"])
    width = (n + 7) // 8
    n_planes = np.diff(start) // np.maximum(width, 1)
    for j in range(int(n_planes.max(initial=0))):
        some = np.flatnonzero((n_planes > j)[row])
        r = row[some]
        times[some] += (planes[start[r] + j * width[r] + rank[some] // 8] >> (rank[some] % 8) & 1).astype(np.int64) << j
    return row, doc, times


def index_links(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents and the inverted index of their links, in one stored table.

    A row with a ``pair`` lists its documents in a ``block`` by their ``slot``; the
    others are the documents, with their digests.  Rows with equal ids are
    documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_model)
        block, slot, entries = TaskContext.get().partitionId() << 24, 0, 0
        keys: list[np.ndarray] = []
        times: list[np.ndarray] = []

        def postings() -> pa.RecordBatch:
            found = pack_postings(*_merged(np.concatenate(keys), np.concatenate(times)))
            size = len(found["pair"])
            columns = [pa.nulls(size, kind) for kind in (id_type, pa.int32(), *_DIGEST.values())]
            return pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), *columns, *found.values()], names=names)

        names = ["block", "id", "slot", *_DIGEST, *_POSTING]
        for batch in batches:
            id_type = batch["id"].type
            for at in range(0, len(batch), _ROWS):
                some = batch.slice(at, _ROWS)
                if slot + len(some) > BLOCK_DOCS or entries > BLOCK_ENTRIES:
                    yield postings()
                    keys, times, block, slot, entries = [], [], block + 1, 0, 0
                found = list(aligner.align(some["text"].to_pylist()))
                pairs = np.concatenate([f[1] for f in found]).astype(np.uint64)
                own = np.repeat(np.arange(slot, slot + len(some), dtype=np.uint64), [len(f[1]) for f in found])
                keys.append(pairs << np.uint64(16) | own)
                times.append(np.concatenate([f[2] for f in found]))
                digests = [pa.array(x, kind) for x, kind in zip(zip(*(f[0] for f in found), strict=True), _DIGEST.values(), strict=True)]
                slots = pa.array(range(slot, slot + len(some)), pa.int32())
                empty = [pa.nulls(len(some), kind) for kind in _POSTING.values()]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block)), some["id"], slots, *digests, *empty], names=names)
                slot, entries = slot + len(some), entries + len(pairs)
        if slot:
            yield postings()

    columns = ", ".join(f"{name} {_SQL[kind]}" for name, kind in (_DIGEST | _POSTING).items())
    schema = f"block long, id {dict(docs.dtypes)[id_col]}, slot int, {columns}"
    return stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema), "links")


def count_pairs(index: DataFrame) -> DataFrame:
    """Every linked pair: ``a``, ``b``, ``n_docs`` (documents that hold it) and ``is_best``, if no other pair of ``a`` is in more."""
    pairs = index.filter("pair is not null").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    pairs = pairs.select("pair", F.shiftright("pair", 24).cast("int").alias("a"), F.col("pair").bitwiseAND((1 << 24) - 1).cast("int").alias("b"), "n_docs")
    best = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    return pairs.join(best, "a").select("pair", "a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def _score_block(key: tuple, postings: pa.Table, scores: pa.Table) -> pa.Table:
    """Adds up, over one block, what its pairs are worth to each document."""
    order = np.argsort(scores["of_pair"].to_numpy())
    found = order[np.searchsorted(scores["of_pair"].to_numpy(), postings["pair"].to_numpy(), sorter=order)]
    row, doc, times = unpack_postings(postings)
    counts, best = scores["n"].to_numpy()[found], scores["is_best"].to_numpy(zero_copy_only=False)[found]
    size = int(doc.max(initial=-1)) + 1
    n_best, count_sum = np.zeros(size, np.int64), np.zeros(size, np.int64)
    np.add.at(n_best, doc, times * best[row])
    np.add.at(count_sum, doc, times * counts[row])
    return pa.table({"block": np.full(size, key[0].as_py()), "slot": pa.array(range(size), pa.int32()), "n_best": n_best, "count_sum": count_sum})


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each text in two vocabularies are linked, and how common its links are.

    Columns: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is in as many documents as any pair of its A id), ``count_sum`` (the
    documents of each link's pair, added up) and ``groups_sha256``.  Texts are read
    with a blank before them.  A text that is missing or empty, or that a
    vocabulary cannot write back byte for byte, has no tokens: zeros and ''.
    """
    index = index_links(docs, byte_vocabulary, piece_model, id_col, text_col)
    postings = index.filter("pair is not null").select("block", "pair", "n_docs", "docs", "planes")
    scores = postings.select("block", "pair").join(count_pairs(index), "pair")
    scores = scores.select(F.col("block").alias("of_block"), F.col("pair").alias("of_pair"), F.col("n_docs").alias("n"), "is_best")
    by_block = postings.groupBy("block").cogroup(scores.groupBy("of_block"))
    summed = by_block.applyInArrow(_score_block, "block long, slot int, n_best long, count_sum long")
    known = index.filter("pair is null").join(summed, ["block", "slot"], "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return known.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256")


def default_piece_model() -> str:
    """The sentence piece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
