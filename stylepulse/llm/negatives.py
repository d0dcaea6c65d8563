"""Hard negatives: for an anchor and its positive, rows of other labels that score somewhat below the positive.

All rows lie in a multiway tree.  A node has several split points, and a row goes to
the nearest.  For every split point the node keeps the least and the greatest
distance to the rows below each of its siblings.  A search for scores in a window is
a search for distances in a ring around the anchor; a sibling whose distances cannot
meet the ring is left out, and all rows of the leaves that remain are compared.  So
the results are exact.

Scores are inner products.  One more component gives all rows the same length, which
turns a higher score into a smaller distance.

The tree is fitted on a bounded sample of rows; distances and leaves cover all of
them.  Leaves are stored in chunks and meet the anchors in packs, so no task needs
all rows of a leaf at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.llm.tables import stored

#: Rows that the tree is fitted on, at most.
SAMPLE_ROWS = 16_384
#: Split points of a node, and sample rows that a leaf may have.
FAN_OUT, LEAF_SAMPLE = 8, 512
#: Rows in a chunk of a leaf, anchors in a pack, and rows of a leaf that meet the same copy of a pack.
CHUNK_ROWS, PACK_ROWS, LANE_ROWS = 1024, 512, 1 << 17

_CHUNK = "leaf int, lane int, ids binary, labels binary, vectors binary"
_PACK = "leaf int, anchors binary, anchor_labels binary, anchor_vectors binary, lows binary, highs binary"
_HIT = "anchor long, window int, other long, score long"


@dataclass
class Node:
    """Split points with the node or leaf below each, and the distances from every point (row) to the rows below each point (column)."""

    points: np.ndarray
    below: list[Node | int] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.least = np.full((len(self.points),) * 2, np.inf)
        self.most = np.full((len(self.points),) * 2, -np.inf)


class DistanceTree:
    """The tree over vectors of the same length ``radius`` once they are lifted."""

    def __init__(self, sample: np.ndarray, radius: float):
        self.radius, self.n_leaves, self.nodes = radius, 0, []
        self._root = self._grow(self.lift(sample))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Adds the component that gives each vector the length ``radius``."""
        return np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(1), 0))])

    def _grow(self, rows: np.ndarray) -> Node | int:
        points = rows[:1]
        nearest = _distances(rows, points)[:, 0] if len(rows) > LEAF_SAMPLE else np.zeros(0)
        while len(nearest) and len(points) < FAN_OUT and nearest.max() > 0:  # the next point is the one farthest from the others
            points = np.concatenate([points, rows[[nearest.argmax()]]])
            nearest = np.minimum(nearest, _distances(rows, points[-1:])[:, 0])
        if len(points) == 1:
            self.n_leaves += 1
            return self.n_leaves - 1
        node = Node(points)
        self.nodes.append(node)
        side = _distances(rows, points).argmin(1)
        node.below = [self._grow(rows[side == j]) if (side == j).any() else self._grow(points[[j]]) for j in range(len(points))]
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector; the nodes' distances are widened to cover them."""
        leaves = np.zeros(len(vectors), np.int32)

        def go(node: Node | int, at: np.ndarray, rows: np.ndarray) -> None:
            if isinstance(node, int):
                leaves[at] = node
                return
            distance = _distances(rows, node.points)
            side = distance.argmin(1)
            for j in np.unique(side):
                own = side == j
                node.least[:, j] = np.minimum(node.least[:, j], distance[own].min(0))
                node.most[:, j] = np.maximum(node.most[:, j], distance[own].max(0))
                go(node.below[j], at[own], rows[own])

        if len(vectors):
            go(self._root, np.arange(len(vectors)), self.lift(vectors))
        return leaves

    def search(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that may hold a score from ``low`` to ``high``, each with the numbers of its anchors."""
        square = (anchors**2).sum(1) + self.radius**2
        near, far = (np.sqrt(np.maximum(square - 2 * s, 0)) for s in (high, low))
        slack = 1e-6 * (1 + self.radius + np.sqrt((anchors**2).sum(1)))

        def go(node: Node | int, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            if isinstance(node, int):
                yield node, at
                return
            distance = np.sqrt(np.maximum(square[at, None] - 2 * anchors[at] @ node.points[:, :-1].T, 0))
            for j, below in enumerate(node.below):
                meets = (distance - far[at, None] <= node.most[:, j] + slack[at, None]) & (distance + far[at, None] >= node.least[:, j] - slack[at, None])
                meets &= near[at, None] - distance <= node.most[:, j] + slack[at, None]
                if (some := meets.all(1)).any():
                    yield from go(below, at[some])

        if len(anchors):
            yield from go(self._root, np.flatnonzero(low <= high))


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Of each row of scores, the places of the ``k`` best that are not -inf; equal ones by smaller id."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    for row, limit in zip(scores, least, strict=True):
        found = np.flatnonzero((row >= limit) & (row > -np.inf))
        yield found[np.lexsort((ids[found], -row[found]))[:k]]


def _allowed(scores: np.ndarray, anchors, labels, ids, other_labels, low, high, same_label: bool) -> np.ndarray:
    fits = (labels[:, None] == other_labels) == same_label
    return np.where(fits & (anchors[:, None] != ids) & (scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, width)


class NegativeIndex:
    """All rows in their leaves, ready for searches by score window."""

    def __init__(self, rows: DataFrame):
        """``rows``: ``id`` (long), ``label`` (long) and ``vector`` (whole numbers as little-endian doubles)."""
        self._rows = rows = stored(rows, "vectors")
        size, square = rows.agg(F.max(F.length("vector")), F.max("square")).first()
        self._width, radius = (size or 8) // 8, float(square or 0) ** 0.5
        sample = rows.select("id", "label", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        self._sample = sample["id"].to_numpy(), sample["label"].to_numpy(), _vectors(sample["vector"], self._width)
        self._tree = DistanceTree(self._sample[2], radius) if len(sample) else None
        self._chunks = self._fill() if len(sample) else None

    def _fill(self) -> DataFrame:
        """Stores the chunks of all leaves and gathers the distances that each task has seen, a fixed number for each."""
        sent, width = self._rows.sparkSession.sparkContext.broadcast(self._tree), self._width

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = sent.value
            waiting: dict[int, list[tuple]] = {}

            def chunk(leaf: int) -> tuple:
                ids, labels, vectors = (np.concatenate(x) for x in zip(*waiting.pop(leaf), strict=True))
                return leaf, int(ids[0]) & 0x7FFFFFFF, ids.tobytes(), labels.tobytes(), vectors.tobytes(), None

            names = ["leaf", "lane", "ids", "labels", "vectors", "seen"]
            for batch in batches:
                ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), _vectors(batch["vector"], width)
                leaves, full = tree.place(vectors), []
                for leaf in np.unique(leaves).tolist():
                    own = np.flatnonzero(leaves == leaf)
                    for at in range(0, len(own), CHUNK_ROWS):
                        some = own[at : at + CHUNK_ROWS]
                        waiting.setdefault(leaf, []).append((ids[some], labels[some], vectors[some]))
                        if sum(len(x[0]) for x in waiting[leaf]) >= CHUNK_ROWS:
                            full.append(chunk(leaf))
                if full:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in full], schema)
            last = [chunk(leaf) for leaf in list(waiting)]
            seen = b"".join(part.tobytes() for node in tree.nodes for part in (node.least, node.most))
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in [*last, (None, None, None, None, None, seen)]], schema)

        binary = {name: pa.binary() for name in ("ids", "labels", "vectors", "seen")}
        schema = pa.schema({"leaf": pa.int32(), "lane": pa.int32(), **binary})
        table = stored(self._rows.select("id", "label", "vector").mapInArrow(run, f"{_CHUNK}, seen binary"), "leaves")
        for (seen,) in table.filter("seen is not null").select("seen").toLocalIterator():
            values, at = np.frombuffer(seen), 0
            for node in self._tree.nodes:
                size = node.least.size
                node.least = np.minimum(node.least, values[at : at + size].reshape(node.least.shape))
                node.most = np.maximum(node.most, values[at + size : at + 2 * size].reshape(node.most.shape))
                at += 2 * size
        return table.filter("leaf is not null").drop("seen")

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows for each window of each anchor, as ``anchor``, ``window``, ``other``, ``score`` and ``rank``.

        ``anchors``: ``id``, ``label``, ``vector`` and the windows ``lows`` and
        ``highs`` (arrays of doubles, equally many for all).  With ``same_label`` only
        rows of the anchor's label count, else only others; an anchor's own id never does.
        """
        spark = anchors.sparkSession
        if self._tree is None:
            return spark.createDataFrame([], f"{_HIT}, rank int")
        sent, width = spark.sparkContext.broadcast((self._tree, self._sample)), self._width

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, (ids, labels, vectors) = sent.value
            for batch in batches:
                for at in range(0, len(batch), PACK_ROWS):
                    some = batch.slice(at, PACK_ROWS)
                    own, own_labels, own_vectors = some["id"].to_numpy(), some["label"].to_numpy(), _vectors(some["vector"], width)
                    lows, highs = (np.array(some[c].to_pylist(), float).reshape(len(some), -1) for c in ("lows", "highs"))
                    scores = own_vectors @ vectors.T
                    for w in range(lows.shape[1]):  # what the sample holds is a lower limit for the k-th best
                        fits = _allowed(scores, own, own_labels, ids, labels, lows[:, w], highs[:, w], same_label)
                        if len(ids) > k:
                            lows[:, w] = np.maximum(lows[:, w], np.partition(fits, -k, axis=1)[:, -k])
                    rows = []
                    for leaf, which in tree.search(own_vectors, np.where(lows <= highs, lows, np.inf).min(1), np.where(lows <= highs, highs, -np.inf).max(1)):
                        rows.append((leaf, *(x[which].tobytes() for x in (own, own_labels, own_vectors, lows, highs))))
                    names = [c.split()[0] for c in _PACK.split(", ")]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema([(names[0], pa.int32()), *((n, pa.binary()) for n in names[1:])]))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    one = {name: batch[name][row].as_buffer() for name in batch.schema.names}
                    ids, labels, own, own_labels = (np.frombuffer(one[c], "<i8") for c in ("ids", "labels", "anchors", "anchor_labels"))
                    vectors, own_vectors = (np.frombuffer(one[c], "<f8").reshape(-1, width) for c in ("vectors", "anchor_vectors"))
                    lows, highs = (np.frombuffer(one[c], "<f8").reshape(len(own), -1) for c in ("lows", "highs"))
                    scores = own_vectors @ vectors.T
                    hits = []
                    for w in range(lows.shape[1]):
                        fits = _allowed(scores, own, own_labels, ids, labels, lows[:, w], highs[:, w], same_label)
                        for i, found in enumerate(_best(fits, ids, k)):
                            hits.append(np.column_stack([np.full(len(found), own[i]), np.full(len(found), w), ids[found], fits[i, found].astype(np.int64)]))
                    hits = np.concatenate(hits) if hits else np.zeros((0, 4), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(hits.T, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["anchor", "window", "other", "score"])

        packs = stored(anchors.select("id", "label", "vector", "lows", "highs").mapInArrow(pack, _PACK), "anchor-packs")
        # A leaf of many rows is shared out over lanes, each with its own copy of the packs; one row for each leaf.
        lanes = self._chunks.groupBy("leaf").agg((F.sum(F.length("ids")) / (8 * LANE_ROWS) + 1).cast("int").alias("lanes"))
        chunks = self._chunks.join(F.broadcast(lanes), "leaf").withColumn("lane", F.col("lane") % F.col("lanes")).drop("lanes")
        packs = packs.join(F.broadcast(lanes), "leaf").withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))).drop("lanes")
        # Packed vectors take far less space in files than in memory, so their size there must not decide for a broadcast.
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        packs, chunks = (side.repartition(n, "leaf", "lane") for side in (packs, chunks))
        hits = packs.hint("merge").join(chunks, ["leaf", "lane"]).drop("leaf", "lane").mapInArrow(compare, _HIT)
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
        return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def whole_numbers(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector``, whose components are ``floor(scale * x)``, with its ``square``; unusable rows are left out, identical ones count once."""
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(usable).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), values.alias("values")).distinct()
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((len(batch), width))
            for i, values in enumerate(batch["values"]):
                vectors[i, : len(values)] = values.values.to_numpy()
            vectors = np.floor(scale * vectors)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], packed, pa.array((vectors**2).sum(1))], names=["id", "label", "vector", "square"])

    return rows.mapInArrow(run, "id long, label long, vector binary, square double")


def mine_hard_negatives(
    rows: DataFrame,
    anchors: str,
    n_positives: int = 5,
    n_negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is a condition on ``id`` that chooses the anchors.  The positives of
    an anchor are its best rows of the same label; negatives have another label and
    score from ``share[0]`` to ``share[1]`` percent of the positive.  Equal scores are
    ordered by id.  Scores are inner products of the vectors times ``scale``, rounded
    down to whole numbers.  Rows without an id, label or vector, or with a missing or
    endless component, take no part; identical rows count once; a vector shorter than
    others ends in zeros.  An anchor without positives or negatives has no rows.
    """
    index = NegativeIndex(whole_numbers(rows, id_col, vector_col, label_col, scale))
    chosen = index._rows.filter(anchors)
    everything = [F.array(F.lit(x)).alias(n) for n, x in (("lows", float("-inf")), ("highs", float("inf")))]
    positives = stored(index.search(chosen.select("*", *everything), n_positives, same_label=True), "positives")
    # An anchor has at most `n_positives` windows; those that it lacks are empty.
    by_rank = [F.max(F.when(F.col("rank") == i + 1, F.col("score"))) for i in range(n_positives)]
    windows = positives.groupBy(F.col("anchor").alias("id")).agg(F.array(*by_rank).alias("scores"))
    lows = F.transform("scores", lambda s: F.coalesce(F.ceil(share[0] * s / 100).cast("double"), F.lit(float("inf"))))
    highs = F.transform("scores", lambda s: F.coalesce(F.floor(share[1] * s / 100).cast("double"), F.lit(float("-inf"))))
    negatives = index.search(chosen.join(windows.hint("merge"), "id").select("id", "label", "vector", lows.alias("lows"), highs.alias("highs")), n_negatives, same_label=False)
    paired = positives.select("anchor", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window"))
    return negatives.join(paired.hint("merge"), ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
