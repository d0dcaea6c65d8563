"""Passages that occur more than once in a corpus: seeds found by winnowing, then extended both ways.

A window is a run of ``WINDOW`` words.  Of the short word runs inside a window, the
one with the smallest hash is its seed, so equal windows have equal seeds at the
same place.  Neighbouring windows mostly share a seed; together they reach from the
seed as far to both sides as it stands for windows.  Documents are joined on their
seeds, and only a seed that occurs twice goes further:

- where the whole reach around it occurs again, all its windows are repeats;
- where it does not, because a repeat begins or ends there, each window is looked up.

Overlapping repeated windows make up the maximal repeats.  No list of the places
of a seed is ever gathered, so a passage may stand in any share of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.llm.hashing import SliceHasher
from stylepulse.llm.tables import join_spread, stored

#: Words in the shortest repeat.
WINDOW = 35
#: Words in a seed. Shorter ones are fewer but more of them occur twice by chance.
SEED = 8

#: Arrow types of the columns that tasks add to a document's id and text key.
_SEEDS = {"seed": pa.int64(), "reach": pa.int64(), "first": pa.int32(), "n": pa.int32()}
_WINDOWS = {"window": pa.int64(), "first": pa.int32()}
_ROWS = 500


class WindowHasher:
    """Hashes of a text's word windows and their seeds."""

    def __init__(self, window: int) -> None:
        self._hasher, self._window = SliceHasher(), window

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words joined by single blanks, as bytes, and where each word starts and ends."""
        data = np.frombuffer(b" ".join((text or "").encode("utf-8", "replace").split()), np.uint8)
        if not len(data):
            return data, np.zeros(0, np.int64), np.zeros(0, np.int64)
        gaps = np.flatnonzero(data == 0x20)
        return data, np.append(0, gaps + 1), np.append(gaps, len(data))

    def seeds(self, text: str | None) -> tuple[np.ndarray, ...]:
        """Of each seed: its hash, the hash of its reach, its first window and the number of its windows."""
        data, starts, ends = self.read(text)
        if len(starts) < self._window:
            return (np.zeros(0, np.int64),) * 4
        runs = self._hasher.hash_slices(data, starts[: len(starts) - SEED + 1], ends[SEED - 1 :])
        views = np.lib.stride_tricks.sliding_window_view(runs, self._window - SEED + 1)
        place = np.arange(len(views)) + np.concatenate([views[i : i + 4096].argmin(1) for i in range(0, len(views), 4096)])
        first = np.flatnonzero(np.append(True, np.diff(place) != 0))
        n = np.diff(np.append(first, len(place)))
        reach = self._hasher.hash_slices(data, starts[first], ends[first + n + self._window - 2])
        return runs[place[first]].view(np.int64), reach.view(np.int64), first, n

    def windows(self, text: str | None, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes and places of ``n`` windows from each of ``first`` on."""
        data, starts, ends = self.read(text)
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return self._hasher.hash_slices(data, starts[at], ends[at + self._window - 1]).view(np.int64), at


def _schema(docs: DataFrame, id_col: str, extra: str) -> str:
    return f"id {dict(docs.dtypes)[id_col]}, copy int, {extra}"


def _spread(batch: pa.RecordBatch, rows: list[int], found: list[tuple[np.ndarray, ...]], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    """The id and text key of each row, repeated beside what was found in its text."""
    repeated = pa.array(np.repeat(rows, [len(x[0]) for x in found]), pa.int64())
    parts = [pa.array(np.concatenate([x[i] for x in found]), kind) for i, kind in enumerate(columns.values())]
    return pa.RecordBatch.from_arrays([batch["id"].take(repeated), batch["copy"].take(repeated), *parts], names=["id", "copy", *columns])


def _seeds(docs: DataFrame, id_col: str, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(window)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some = batch.slice(at, _ROWS)
                yield _spread(some, list(range(len(some))), [hasher.seeds(t) for t in some["text"].to_pylist()], _SEEDS)

    return docs.mapInArrow(run, _schema(docs, "id", "seed long, reach long, first int, n int"))


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """The windows of seeds whose reach does not decide about them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(window)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some, rows, found = batch.slice(at, _ROWS), [], []
                for i, seeds in enumerate(some["seeds"].to_pylist()):
                    if open_ones := [(s["first"], s["n"]) for s in seeds or () if s["look_up"]]:
                        rows.append(i)
                        found.append(hasher.windows(some["text"][i].as_py(), *np.array(open_ones).T))
                if rows:
                    yield _spread(some, rows, found, _WINDOWS)

    return docs.mapInArrow(run, _schema(docs, "id", "window long, first int"))


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    """Rows are told apart by id and text, so repeated ids do no harm."""
    return a["id"].eqNullSafe(b["id"]) & (a["copy"] == b["copy"])


def _with_repeats(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``id``, ``copy`` and ``text`` of every row, with ``repeats``: (first, n) of runs of repeated windows, in any order."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.hash(text_col).alias("copy"))
    seeds = _seeds(texts, "id", window)
    twice = stored(seeds.groupBy("seed").count().filter("count > 1"), "seed-counts")
    shared = stored(join_spread(seeds, twice, "seed", "count", "left_semi").drop("seed"), "shared-seeds")
    # One place of each reach looks its windows up, for the places where only a part of it occurs.
    place = F.xxhash64("id", "copy", "first")
    reaches = stored(shared.groupBy("reach").agg(F.count("*").alias("times"), F.min(place).alias("speaker")), "reaches")
    judged = join_spread(shared, reaches, "reach", "times").select(
        "id", "copy", F.struct("first", "n", (F.col("times") > 1).alias("repeated"), (F.col("speaker") == place).alias("look_up")).alias("seed")
    )
    by_text = judged.groupBy("id", "copy").agg(F.collect_set("seed").alias("seeds"))
    known = texts.join(by_text, _same_text(texts, by_text), "left").select(texts["*"], "seeds")
    windows = _windows(known, window)
    again = windows.groupBy("window").count().filter("count > 1").select("window")
    hits = windows.join(again, "window", "left_semi").groupBy("id", "copy").agg(F.collect_set("first").alias("firsts"))
    runs = F.transform(F.filter("seeds", lambda s: s["repeated"]), lambda s: F.struct(s["first"].alias("first"), s["n"].alias("n")))
    single = F.transform("firsts", lambda i: F.struct(i.alias("first"), F.lit(1).alias("n")))
    nothing = F.array().cast("array<struct<first:int,n:int>>")
    repeats = F.concat(F.coalesce(runs, nothing), F.coalesce(single, nothing))
    return known.join(hits, _same_text(known, hits), "left").select(known["id"], known["copy"], "text", repeats.alias("repeats"))


def _covered(n_words: int, repeats: list[dict], window: int) -> np.ndarray:
    """Which words lie in a repeated window."""
    change = np.zeros(n_words + 1, np.int64)
    for r in repeats:
        change[r["first"]] += 1
        change[r["first"] + r["n"] + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The maximal repeats: id, ``first_word`` and ``end_word`` (exclusive), counted in words from 0.

    Every word in them lies in a run of ``window`` words that also starts somewhere
    else, in another row or in the same text.  Words are parted by ASCII white space
    and compared as they are.  Repeated rows repeat each other.  Texts that are
    missing, or shorter than ``window``, have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans = [], []
            for i, repeats in enumerate(batch["repeats"].to_pylist()):
                if repeats:
                    inside = _covered(max(r["first"] + r["n"] for r in repeats) + window - 1, repeats, window)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]])))
                    rows += [i] * (len(edges) // 2)
                    spans.append(edges.reshape(-1, 2))
            at = np.concatenate(spans) if spans else np.zeros((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows, pa.int64())), pa.array(at[:, 0]), pa.array(at[:, 1])], names=["id", "first_word", "end_word"])

    found = _with_repeats(docs, id_col, text_col, window).select("id", "repeats")
    return found.mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, first_word long, end_word long").withColumnRenamed("id", id_col)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Each row's id, ``n_words``, ``n_removed`` and ``kept_text``: the words outside all repeats, joined by single blanks.

    All places of a repeat are removed, the first one too.  A missing text has no
    words and an empty ``kept_text``.  See ``find_repeats`` for what a repeat is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some, totals, removed, kept = batch.slice(at, _ROWS), [], [], []
                for text, repeats in zip(some["text"].to_pylist(), some["repeats"].to_pylist(), strict=True):
                    words = (text or "").encode("utf-8", "replace").split()
                    inside = _covered(len(words), repeats, window) if repeats else np.zeros(len(words), bool)
                    totals.append(len(words))
                    removed.append(int(inside.sum()))
                    kept.append(b" ".join([w for w, gone in zip(words, inside.tolist(), strict=True) if not gone] if removed[-1] else words).decode())
                yield pa.RecordBatch.from_arrays([some["id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    found = _with_repeats(docs, id_col, text_col, window).select("id", "text", "repeats")
    result = found.mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", id_col)
