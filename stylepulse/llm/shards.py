"""Placing documents in shards that are balanced in bytes, tokens and rows at once.

Copies of one text stay together as long as they fit.  Small groups are gathered
into a fixed number of bundles; a large group is placed by itself and split only
if no shard has room for it.  Each load goes to the shard whose free capacity
points most nearly the same way as the load: the highest dot product of the two
vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.llm.tables import stored

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16
#: Bundles for each shard; the driver places this many vectors a shard, whatever the input.
BUNDLES_PER_SHARD = 512
#: Rows of a shard are numbered in so many independent parts.
NUMBERING_PARTS = 256


def place_loads(loads: np.ndarray, n_shards: int, groups: list[range] | tuple = ()) -> np.ndarray:
    """The shard of each load vector (rows of ``loads``), largest first.

    The rows of a group, a range of row numbers, go to one shard if any has room for all of them.
    """
    total = np.maximum(loads.sum(axis=0), 1)
    share = loads / total
    free = np.full((n_shards, loads.shape[1]), 1 / n_shards)
    shard = np.zeros(len(loads), int)

    def place(rows: list[int] | range, load: np.ndarray, shards: np.ndarray) -> None:
        best = shards[np.argmax(free[shards] @ load)]
        shard[rows] = best
        free[best] -= load

    grouped = {i for group in groups for i in group}
    units = [*groups, *([i] for i in range(len(loads)) if i not in grouped)]
    sums = np.array([share[unit].sum(axis=0) for unit in units])
    anywhere = np.arange(n_shards)
    for u in np.argsort(-sums.max(axis=1), kind="stable"):
        room = np.flatnonzero((free + 1e-12 >= sums[u]).all(axis=1)) if len(units[u]) > 1 else anywhere
        if len(room):
            place(units[u], sums[u], room)
        else:
            for i in units[u]:
                place([i], share[i], anywhere)
    return shard


def balance_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place there from 0.

    ``size`` is the text's UTF-8 bytes and ``ROW_BYTES``; tokens are words parted
    by blanks.  A group of equal texts that no shard has room for is dealt over
    several, so one text that fills a third of the table does not fill one shard.  A missing text counts as empty, but not as equal to an empty one.
    """
    n_bundles = n_shards * BUNDLES_PER_SHARD
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.size(F.split(text, "[ \t\n]+")).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(F.coalesce(F.concat(F.lit("t"), F.col(text_col)), F.lit("")).cast("binary"))).alias("text_key"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).first()
    if not total["rows"]:
        placed = rows.withColumn("bundle", F.lit(0)).withColumn("shard", F.lit(0))
    else:
        placed = _place_rows(rows, id_col, total, n_shards, n_bundles)
    return _number(placed, id_col).select(id_col, "size", "text_crc32", "shard", "slot")


def _place_rows(rows: DataFrame, id_col: str, total, n_shards: int, n_bundles: int) -> DataFrame:
    measures = ("size", "tokens", "rows")
    group = rows.groupBy("text_key").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    share = F.greatest(*[F.col(m) / float(max(total[m], 1)) for m in measures])
    # At most 3 * 8 * n_shards groups can hold this share of one measure.
    large = group.filter((share > 1 / (8 * n_shards)) & (F.col("rows") > 1)).select(
        "text_key", F.ceil(share * 8 * n_shards).cast("int").alias("parts")
    )
    # Each large group has bundles of its own, after those that the others share.
    groups, places, end = [], [], n_bundles
    for key, parts in sorted(large.collect()):
        groups.append(range(end, end + parts))
        places.append((key, parts, end))
        end += parts
    own = rows.sparkSession.createDataFrame(places, "text_key binary, parts int, first_bundle int")
    by_text = F.pmod(F.xxhash64("text_key"), F.lit(n_bundles)).cast("int")
    by_part = (F.col("first_bundle") + F.pmod(F.xxhash64(id_col), F.col("parts"))).cast("int")
    bundled = rows.join(F.broadcast(own), "text_key", "left").withColumn("bundle", F.coalesce(by_part, by_text))
    measured = bundled.groupBy("bundle").agg(F.sum("size"), F.sum("tokens"), F.count("*")).toPandas()
    loads = np.zeros((end, len(measures)))
    loads[measured["bundle"]] = measured.iloc[:, 1:].to_numpy(float)
    shard = place_loads(loads, n_shards, groups)
    shards = rows.sparkSession.createDataFrame(list(enumerate(shard.tolist())), "bundle int, shard int")
    return bundled.join(F.broadcast(shards), "bundle")


def _number(placed: DataFrame, id_col: str) -> DataFrame:
    """Adds ``slot``: rows of a shard are numbered by parts, and each part starts where the last one ended."""
    from pyspark.sql import Window

    cut = placed.withColumn("part", F.pmod(F.xxhash64(id_col, "text_key"), F.lit(NUMBERING_PARTS)))
    sizes = cut.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = sizes.select(
        "shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_col))
    return cut.withColumn("within", within).join(F.broadcast(before), ["shard", "part"]).withColumn("slot", F.col("before") + F.col("within") - 1)
