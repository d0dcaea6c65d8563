"""Packing documents into training sequences of a fixed number of tokens.

The packing is worked out on the counts of each piece length, of which there are
no more than the capacity, so the plan has the same size for any corpus.  Pieces
longer than a third of a sequence are matched two by two, each with the longest
partner that fits; shorter ones then fill the tightest gap that holds them.
Every piece finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.llm.tables import as_text, stored
from stylepulse.llm.tokens import text_encoder

_PIECES = "piece int, start long, length int, ids_crc32 long, ids binary, part int, within long"


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences: (number of sequences, [(length, pieces of it in each)]).

    ``counts`` has the number of pieces by length.  Takes time and space in the
    number of different lengths, not of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def add(times: int, filling: list[tuple[int, int]]) -> None:
        if times:
            gaps.setdefault(capacity - sum(n * k for n, k in filling), []).append((times, filling))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        for partner in large:
            if not left[n]:
                break
            if partner <= n and n + partner <= capacity and left[partner]:
                times = left[n] // 2 if partner == n else min(left[n], left[partner])
                left[n] -= times
                left[partner] -= times
                add(times, [(n, 2)] if partner == n else [(n, 1), (partner, 1)])
        add(left[n], [(n, 1)])
        left[n] = 0
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            gap = min((g for g in gaps if g >= n), default=capacity)
            times, filling = gaps[gap].pop() if gap in gaps else (left[n], [])
            if gap in gaps and not gaps[gap]:
                del gaps[gap]
            each = min(gap // n, left[n])
            used = min(times, left[n] // each)
            add(times - used if filling else 0, filling)
            add(used, [*filling, (n, each)])
            left[n] -= used * each
    return [x for same_gap in gaps.values() for x in same_gap]


class _Places:
    """Looks up the sequence and offset of the i-th piece of a length."""

    def __init__(self, plan: list[tuple[int, list[tuple[int, int]]]]):
        rows, numbered, sequence = [], {}, 0
        for times, filling in plan:
            offset = 0
            for length, each in filling:
                first = numbered.get(length, 0)
                rows.append((length, first, each, sequence, offset))
                numbered[length] = first + times * each
                offset += length * each
            sequence += times
        self._rows = np.array(sorted(rows), np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self._rows[:, 0].astype(float) * 2.0**40 + self._rows[:, 1]
        row = self._rows[np.searchsorted(keys, length * 2.0**40 + number, side="right") - 1]
        nth = number - row[:, 1]
        return row[:, 3] + nth // row[:, 2], row[:, 4] + nth % row[:, 2] * length


def cut_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text", plain_marks: bool = False
) -> DataFrame:
    """One row for each piece: a document's ids and ``end_id``, cut only if longer than ``capacity``.

    All pieces of a cut document but the first are full.  ``within`` numbers the
    pieces of one length in ``part``, the task that made them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = text_encoder(vocabulary, plain_marks), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some, rows = batch.iloc[at : at + 500], []
                for key, ids in zip(some.iloc[:, 0], encoder.encode(some.iloc[:, 1]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        data = ids[start:end].tobytes()
                        rows.append((key, piece, start, end - start, zlib.crc32(data), data, part, seen[end - start]))
                        seen[end - start] += 1
                yield pd.DataFrame(rows, columns=range(8)).set_axis([id_col, *[c.split()[0] for c in _PIECES.split(", ")]], axis=1)

    pieces = docs.select(as_text(id_col), text_col).mapInPandas(cut, f"{id_col} string, {_PIECES}")
    return pieces.withColumn(id_col, F.col(id_col).cast(dict(docs.dtypes)[id_col]))


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", plain_marks: bool = False
) -> DataFrame:
    """Pieces of documents with their place: ``sequence_id`` and ``offset``.

    Columns: the id, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``ids`` (little-endian, 32 bits), ``sequence_id``
    and ``offset``.  A missing text is packed as an empty one: its end id alone.
    Rows that share an id are packed each by itself.  ``plain_marks`` is that of
    ``TextEncoder``.
    """
    pieces = stored(cut_documents(docs, vocabulary, end_id, capacity, id_col, text_col, plain_marks), "pieces")
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    # One count for each length, of which there are at most `capacity`.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        places = _Places(plan)
        for length, number in batches:
            sequence, offset = places.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
            yield pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.join(before.drop("n"), ["length", "part"]).withColumn(
        "place", F.pandas_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("within"))
    )
    return placed.select(id_col, "piece", "start", F.col("length").cast("long"), "ids_crc32", "ids", "place.*")
