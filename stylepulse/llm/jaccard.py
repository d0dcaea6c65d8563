"""Exact set-similarity join of documents on their word shingles.

Documents with equal sets are one set from the start.  Each set is indexed under
its rarest shingles only: two sets that are similar enough must share one of
them.  The list of a shingle is cut into blocks by the sizes of the sets and the
positions that the shingle has in them.  Blocks that leave too little room for
the overlap never meet, because they have no join key in common.

Similar sets come in families, in which comparing all pairs would cost the square
of the family.  So every list has a leader, and each set is first compared with
one leader only, then with one other.  Between families only the leaders are
compared: a member differs from its leader by a known number of shingles, so the
leaders' overlap bounds that of all members.  Most answers follow from it, and
only pairs that it leaves open are compared themselves.  No link is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.llm.components import connected_components
from stylepulse.llm.hashing import SliceHasher
from stylepulse.llm.tables import as_text, free_name, stored

#: Words in a shingle.
WORDS = 5
#: Two sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Counters of the frequency sketch; it sets the order of shingles, not the result.
COUNTERS = 1 << 20

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLOCKS = 64
#: Classes of sizes between a set and the largest that it can be linked with.
_CLASSES = 2
_STEP = (100 / PERCENT) ** (1 / _CLASSES)
#: Lists are hot when their counter is so many times the mean, and more than the least number.
_HOT_TIMES, _HOT_LEAST, _HOT_PARTS = 8, 10_000, 200


class Shingler:
    """Turns texts into sorted arrays of the 64-bit hashes of their different shingles."""

    def __init__(self) -> None:
        self._hasher = SliceHasher()

    def shingles(self, text: str | None) -> np.ndarray:
        """Shingles of words parted by ASCII white space, A-Z in lower case.

        A text of fewer words than a shingle has one, its whole sequence; a text
        without words has none.
        """
        words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
        data = np.frombuffer(b" ".join(words), np.uint8)
        if not len(data):
            return np.zeros(0, np.uint64)
        gaps = np.flatnonzero(data == 0x20)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        if len(words) >= WORDS:
            starts, ends = starts[: len(words) - WORDS + 1], ends[WORDS - 1 :]
        else:
            starts, ends = starts[:1], ends[-1:]
        return np.unique(self._hasher.hash_slices(data, starts, ends))


def _text_key(text_col: str) -> Column:
    """With the id, tells rows apart whose texts differ."""
    return F.xxhash64(text_col)


def _first_row(id_col: str) -> Column:
    """The row with the smallest id, then the smallest text key; rows without an id come last."""
    return F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), "text_key"))


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets_and_sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for each document (id, ``text_key``, ``n_shingles``, ``set_id``), and from each task its shingle counts in blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, counts = Shingler(), np.zeros(COUNTERS, np.int64)
        columns = [id_col, "text_key", "n_shingles", "set_id", "block", "counts"]
        for batch in batches:
            rows = []
            for key, text, text_key in zip(*(batch.iloc[:, i] for i in range(3)), strict=True):
                found = shingler.shingles(text)
                np.add.at(counts, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
                rows.append((key, text_key, len(found), _set_id(found) if len(found) else None, None, None))
            out = pd.DataFrame(rows, columns=range(6), dtype=object)
            yield out.set_axis(columns, axis=1)
        parts = [(None, None, None, None, i, c.astype("<i8").tobytes()) for i, c in enumerate(np.split(counts, _BLOCKS))]
        yield pd.DataFrame(parts, columns=range(6), dtype=object).set_axis(columns, axis=1)

    schema = f"{id_col} string, text_key long, n_shingles long, set_id long, block int, counts binary"
    found = docs.select(as_text(id_col), text_col, _text_key(text_col)).mapInPandas(run, schema)
    return found.withColumn(id_col, F.col(id_col).cast(dict(docs.dtypes)[id_col]))


def _add_counts(blocks: DataFrame) -> np.ndarray:
    """The counts of all tasks together: a fixed number of counters, whatever the input."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch["block"], batch["counts"], strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(data, "<i8")
        yield pd.DataFrame({"block": list(total), "counts": [c.astype("<i8").tobytes() for c in total.values()]})

    counts = np.zeros((_BLOCKS, COUNTERS // _BLOCKS), np.int64)
    for block, data in blocks.repartition(_BLOCKS, "block").mapInPandas(add, "block int, counts binary").collect():
        counts[block] = np.frombuffer(data, "<i8")
    return counts.reshape(-1)


def _index(docs: DataFrame, text_col: str, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of each set: ``shingle``, ``set_id``, ``size``, ``position``, from 0 for the rarest, and ``hot`` for those of very common counters."""
    limit = max(_HOT_LEAST, _HOT_TIMES * int(counts.sum()) // COUNTERS)
    sent = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, counts, seen = Shingler(), sent.value, set()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                parts = []
                for text in batch.iloc[at : at + 1000, 0]:
                    found = shingler.shingles(text)
                    if not len(found) or (key := _set_id(found)) in seen:
                        continue
                    seen.add(key)
                    n = len(found)
                    kept = n - (PERCENT * n + 99) // 100 + 1
                    common = counts[(found % np.uint64(COUNTERS)).astype(np.int64)]
                    order = np.lexsort((found, common))[:kept]
                    parts.append((found[order].view(np.int64), key, n, common[order] > limit))
                if parts:
                    sizes = [len(p[0]) for p in parts]
                    yield pd.DataFrame(
                        {
                            "shingle": np.concatenate([p[0] for p in parts]),
                            "set_id": np.repeat([p[1] for p in parts], sizes),
                            "size": np.repeat([p[2] for p in parts], sizes),
                            "position": np.concatenate([np.arange(k) for k in sizes]),
                            "hot": np.concatenate([p[3] for p in parts]),
                        }
                    )

    return docs.select(text_col).mapInPandas(run, "shingle long, set_id long, size int, position int, hot boolean")


def _enough(common: Column, sizes: Column) -> Column:
    """Whether two sets with so much in common are linked, given the sum of their sizes."""
    return (100 + PERCENT) * common >= PERCENT * sizes


def _may_link(a: str, b: str) -> Column:
    """Whether two members of a list can still overlap enough, if its shingle is the first that they share."""
    room = F.least(F.col(f"{a}.size") - F.col(f"{a}.position"), F.col(f"{b}.size") - F.col(f"{b}.position"))
    return _enough(room, F.col(f"{a}.size") + F.col(f"{b}.size"))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with the sizes of both sets and what they have in ``common``."""

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            found = [np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True) for a, b in zip(left, right, strict=True)]
            yield pd.Series([len(common) for common in found], dtype=np.int64)

    size = (F.octet_length("shingles") / 8).cast("long")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"), size.alias("size_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"), size.alias("size_b"))
    # Only the sets of these pairs travel, and each once for all its partners.
    left, right = (side.join(pairs.select(key).distinct(), key, "left_semi") for side, key in ((left, "a"), (right, "b")))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.pandas_udf(run, "long")("left", "right"))
    return both.select("a", "b", "size_a", "size_b", "common")


def _linked() -> Column:
    return _enough(F.col("common"), F.col("size_a") + F.col("size_b"))


def _shared_lists(index: DataFrame) -> DataFrame:
    """The members of lists that can be linked there, as far as the room in the list and the next sizes in it tell.

    Hot lists are kept whole, and are spread over many tasks.  ``central`` is highest
    for the set from which the others of a family were made: it is in the longest
    lists, and has no shingles of its own that come before theirs.
    """
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("set_id"), F.lit(_HOT_PARTS))).otherwise(0)
    whole = Window.partitionBy("shingle", "part")
    room = F.col("size") - F.col("position")
    # Above zero, the set can lack more shingles and still be linked with one of its own size.
    spare = (100 + PERCENT) * room - 2 * PERCENT * F.col("size")
    ends = index.withColumns({"part": part, "spare": spare}).withColumns(
        {"_lo": F.min("set_id").over(whole), "_hi": F.max("set_id").over(whole), "_most": F.max("spare").over(whole), "_length": F.count("*").over(whole)}
    )
    shared = ends.filter("hot or (_lo < _hi and _most >= 0)").dropDuplicates(["shingle", "part", "set_id"])
    by_size = whole.orderBy("size")
    shared = shared.withColumns({"_smaller": F.lag("size").over(by_size), "_larger": F.lead("size").over(by_size)})
    has_partner = (100 * F.col("_smaller") >= PERCENT * F.col("size")) | _enough(room, F.col("size") + F.col("_larger"))
    weight = F.col("_length") * F.when(F.col("hot"), _HOT_PARTS).otherwise(1) * F.greatest("spare", F.lit(0)).cast("double")
    members = shared.filter(F.col("hot") | has_partner).select("shingle", "set_id", "size", "position", weight.alias("_weight"))
    return stored(members.withColumn("central", F.sum("_weight").over(Window.partitionBy("set_id"))).drop("_weight"), "shingle-lists")


def _sets_of(docs: DataFrame, ids: DataFrame, lists: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The whole sets of all members of lists, each from one of its documents."""
    members = lists.select("set_id").distinct()
    chosen = ids.join(members, "set_id", "left_semi").groupBy("set_id").agg(_first_row(id_col).alias("row")).select("row.id", "row.text_key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(), set()
        for batch in batches:
            found = {_set_id(x): x.tobytes() for x in map(shingler.shingles, batch.iloc[:, 0])}
            new = [key for key in found if key not in seen]
            seen.update(new)
            yield pd.DataFrame({"set_id": np.array(new, np.int64), "shingles": [found[key] for key in new]})

    same = F.col(id_col).eqNullSafe(chosen["id"]) & (_text_key(text_col) == chosen["text_key"])
    texts = docs.select(id_col, text_col).join(chosen, same, "left_semi").select(text_col)
    return stored(texts.mapInPandas(run, "set_id long, shingles binary"), "shingle-sets")


def _with_component(lists: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``component`` is a set's label, or the set itself."""
    if labels is None:
        return lists.withColumn("component", F.col("set_id"))
    known = lists.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return known.withColumn("component", F.coalesce("component", "set_id"))


def _leader_links(lists: DataFrame, labels: DataFrame | None, rank: Column, sets: DataFrame) -> DataFrame:
    """Links of sets (``a``) with one leader each (``b``): of the first members of all its lists by ``rank``, the very first."""
    members = _with_component(lists, labels)
    first = F.min(F.struct(rank.alias("rank"), "set_id", "size", "position", "component")).alias("y")
    leaders = members.groupBy("shingle").agg(first, F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    pairs = members.join(leaders.select("shingle", "y"), "shingle").select(F.struct("set_id", "size", "position", "component").alias("x"), "y")
    met = pairs.filter((F.col("x.component") != F.col("y.component")) & _may_link("x", "y")).groupBy(F.col("x.set_id").alias("a")).agg(F.min("y").alias("y"))
    return stored(_overlaps(stored(met.select("a", F.col("y.set_id").alias("b")), "set-pairs"), sets).filter(_linked()), "set-links")


def _blocks(members: DataFrame, larger: bool) -> DataFrame:
    """Members under the blocks in which they can meet a partner: ``small`` and ``large`` are the classes of both sizes.

    A member is in the block of two classes only if the position of the shingle
    leaves room for the overlap with the smallest set of the other class.
    """
    own = F.floor(F.log(F.col("size").cast("double")) / float(np.log(_STEP)) + 1e-9)
    steps = F.sequence(F.lit(0), F.lit(_CLASSES + 1))
    placed = members.withColumn("own", own).withColumn("other", F.explode(F.transform(steps, lambda d: F.col("own") - d if larger else F.col("own") + d)))
    # A little below the true bound, so that rounding loses nothing.
    least = F.pow(F.lit(_STEP), F.col("other")) * (1 - 1e-7)
    least = F.greatest(least, F.col("size") * (PERCENT / 100 - 1e-7) if larger else F.col("size").cast("double"))
    small, large = ("other", "own") if larger else ("own", "other")
    fits = placed.filter(_enough(F.col("size") - F.col("position"), F.col("size") + least))
    return fits.withColumnsRenamed({small: "small", large: "large"})


def _meet(members: DataFrame, row: Column, *by: str) -> DataFrame:
    """Pairs (``x``, ``y``) of rows from blocks with a common key; with ``by``, one row for each of its values in a block."""

    def side(larger: bool, name: str) -> DataFrame:
        blocks, key = _blocks(members, larger), ["shingle", "small", "large"]
        return blocks.groupBy(*key, *by).agg(row.alias(name)) if by else blocks.select(*key, row.alias(name))

    return side(False, "x").join(side(True, "y"), ["shingle", "small", "large"]).filter("x.component != y.component").drop("shingle", "small", "large")


def _families(links: DataFrame) -> DataFrame:
    """For each set with a leader: ``leader``, and how many shingles it has more (``gain``) and lacks (``loss``)."""
    nearest = F.max_by(F.struct("b", "size_a", "size_b", "common"), F.struct("common", "b")).alias("link")
    near = links.groupBy(F.col("a").alias("set_id")).agg(nearest)
    return near.select("set_id", F.col("link.b").alias("leader"), F.expr("link.size_a - link.common").alias("gain"), F.expr("link.size_b - link.common").alias("loss"))


def _family_links(lists: DataFrame, components: DataFrame, families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between sets of different components, derived from the overlaps of their leaders."""
    known = _with_component(lists.drop("central"), components)
    is_open = known.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("shingle")
    own = {"leader": F.coalesce("leader", "set_id"), "gain": F.coalesce("gain", F.lit(0)), "loss": F.coalesce("loss", F.lit(0))}
    members = stored(known.join(is_open, "shingle").join(families, "set_id", "left").withColumns(own), "open-lists")

    # For a family, the smallest size and the most room of its members in the block.
    family = F.struct(F.first("leader").alias("leader"), F.first("component").alias("component"), F.min("size").alias("size"), F.max(F.expr("size - position")).alias("room"))
    met = _meet(members, family, "leader").filter(_enough(F.least("x.room", "y.room"), F.col("x.size") + F.col("y.size")))
    pairs = met.select(F.least("x.leader", "y.leader").alias("a"), F.greatest("x.leader", "y.leader").alias("b")).distinct()
    answers = stored(_overlaps(stored(pairs, "leader-pairs"), sets), "leader-overlaps")

    widest = members.groupBy("leader").agg(F.max("gain").alias("gain"), F.min("size").alias("size"))
    x, y = (widest.select(F.col("leader").alias(side), F.struct("gain", "size").alias(name)) for side, name in (("a", "x"), ("b", "y")))
    undecided = answers.filter(~_linked()).join(x, "a").join(y, "b")
    undecided = undecided.filter(_enough(F.expr("common + x.gain + y.gain"), F.col("x.size") + F.col("y.size")))
    undecided = stored(undecided.select("a", "b", "common"), "open-leader-pairs")
    links = answers.filter(_linked()).select("a", "b")
    if undecided.isEmpty():
        return links

    concerned = undecided.select(F.explode(F.array("a", "b")).alias("leader")).distinct()
    met = _meet(members.join(concerned, "leader", "left_semi"), F.struct("set_id", "leader", "component", "size", "position", "gain", "loss"))
    met = met.filter(_may_link("x", "y")).withColumns({"a": F.least("x.leader", "y.leader"), "b": F.greatest("x.leader", "y.leader")}).join(undecided, ["a", "b"])
    sizes = F.col("x.size") + F.col("y.size")
    near = met.filter(_enough(F.expr("common + x.gain + y.gain"), sizes)).withColumn("sure", _enough(F.expr("common - x.loss - y.loss"), sizes))
    found = near.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"), "sure").distinct()
    found = stored(found, "set-pairs")
    compared = _overlaps(found.filter("not sure").select("a", "b"), sets).filter(_linked())
    return links.union(found.filter("sure").select("a", "b")).union(compared.select("a", "b"))


def _link_sets(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets with a link."""
    central = _leader_links(lists, None, -F.col("central"), sets)
    # A leader may have a leader itself; longer chains only cost the next round some comparisons.
    above = central.select(F.col("a").alias("b"), F.col("b").alias("top"))
    labels = central.join(above, "b", "left").select(F.col("a").alias("node"), F.coalesce("top", "b").alias("component"))
    others = _leader_links(lists, labels, F.xxhash64("set_id"), sets)
    links = central.union(others)
    components = connected_components(links)
    last = stored(_family_links(lists, components, _families(links), sets), "set-links")
    if last.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(last))


def _with_first(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for each document: id, ``text_key``, ``n_shingles`` and ``first``, the first row of its component; null without words."""
    counted = stored(_sets_and_sketch(docs, id_col, text_col), "shingle-counts")
    ids = counted.filter("block is null").select(id_col, "text_key", "n_shingles", "set_id")
    counts = _add_counts(counted.filter("block is not null").select("block", "counts"))
    lists = _shared_lists(_index(docs, text_col, counts))
    components = None if lists.isEmpty() else _link_sets(lists, _sets_of(docs, ids, lists, id_col, text_col))
    by_set = ids.filter("set_id is not null").groupBy("set_id").agg(_first_row(id_col).alias("first"))
    if components is None:
        by_set = by_set.withColumn("component", F.col("set_id"))
    else:
        by_set = by_set.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = by_set.groupBy("component").agg(F.min("first").alias("first"))
    # Stored, so that the last join is free to split a set that very many documents share.
    groups = stored(by_set.select("set_id", "component").join(smallest, "component").select("set_id", "first"), "set-groups")
    return ids.join(groups, "set_id", "left").select(id_col, "text_key", "n_shingles", "first")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Documents without words are linked with nothing.  Rows that share an id are
    grouped each by its own text; a row without an id takes the group's.
    """
    return _with_first(docs, id_col, text_col).select(id_col, "n_shingles", F.coalesce("first.id", id_col).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with its columns as they are: the one with the smallest id.

    Texts decide, not ids: different texts under one id are kept, and of a row
    that is repeated one is.  Rows without words stay.
    """
    rows = _with_first(docs, id_col, text_col).filter("first is not null")
    is_first = F.col(id_col).eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    counted = rows.groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).agg(F.first(is_first).alias("is_first"), F.count("*").alias("n"))
    # Most rows are first and stand alone; only the others are looked up.
    others = stored(counted.filter("not is_first or n > 1"), "near-copies")
    key = free_name(docs, "_text_key")
    keyed = docs.withColumn(key, _text_key(text_col))

    def same(found: DataFrame) -> Column:
        return keyed[id_col].eqNullSafe(found["_id"]) & (keyed[key] == found["_key"])

    kept = keyed.join(others, same(others), "left_anti")
    repeated = others.filter("is_first")
    if not repeated.isEmpty():
        kept = kept.union(keyed.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, key]))
    return kept.select(docs.columns)
