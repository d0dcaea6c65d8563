"""Token ids of a corpus as compact files, in ascending order of document.

The files are a Parquet folder with one block for each document, and beside it
the code: each id's code length, from the counts over the whole corpus.  Folders
``range=0``, ``range=1``, ... hold consecutive ranges of document ids, and the
rows within them are in order.  Every block can be decoded by itself.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stylepulse.llm.huffman import HuffmanCode, code_lengths
from stylepulse.llm.tables import as_text, stored
from stylepulse.llm.tokens import text_encoder
from stylepulse.session import shared_work_dir

#: Ids in a range of documents, about.
RANGE_IDS = 1 << 23
#: Rows that are encoded or decoded together.
_ROWS = 500


def _tokenise(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text_col: str, plain_marks: bool) -> DataFrame:
    """Ids as bytes, 16 bits each if the vocabulary allows it (``wide`` false), else 32."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(vocabulary, plain_marks)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some = batch.iloc[at : at + _ROWS]
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(some.iloc[:, 1])]
                wide = [bool(x.max() >= 1 << 16) for x in ids]
                data = [x.astype("<u4" if w else "<u2").tobytes() for x, w in zip(ids, wide, strict=True)]
                yield pd.DataFrame({id_col: some.iloc[:, 0].to_numpy(), "n_tokens": [len(x) for x in ids], "wide": wide, "ids": data})

    found = docs.select(as_text(id_col), text_col).mapInPandas(run, f"{id_col} string, n_tokens long, wide boolean, ids binary")
    return found.withColumn(id_col, F.col(id_col).cast(dict(docs.dtypes)[id_col]))


def _ids(data: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(data, "<u4" if wide else "<u2")


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; the driver gets one number for each id of the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for data, wide in zip(batch["ids"], batch["wide"], strict=True):
                found = np.bincount(_ids(data, wide), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    counted = tokens.select("ids", "wide").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    total[counted["id"].to_numpy(int)] = counted["n"]
    return total


def write_token_files(
    docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", plain_marks: bool = False
) -> str:
    """Encodes every text, adds ``end_id``, writes the files to a new folder and returns its path.

    A missing text is written as an empty one.  Documents with equal ids stay
    apart, in any order; those without an id come first.  ``plain_marks`` is that of
    ``TextEncoder``.
    """
    spark = docs.sparkSession
    tokens = stored(_tokenise(docs, vocabulary, end_id, id_col, text_col, plain_marks), "tokens")
    lengths = code_lengths(_count_ids(tokens))
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    n_ranges = int(total // RANGE_IDS) + 1
    cuts = tokens.approxQuantile(id_col, [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges) if n_ranges > 1 else []

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some = batch.iloc[at : at + _ROWS]
                ids = np.concatenate([_ids(d, w) for d, w in zip(some["ids"], some["wide"], strict=True)])
                payloads, marks = code.encode(ids, some["n_tokens"].to_numpy(np.int64))
                yield some[[id_col, "n_tokens"]].assign(checkpoints=marks, payload=payloads)

    coded = tokens.withColumn(id_col, as_text(id_col)).mapInPandas(encode, f"{id_col} string, n_tokens long, checkpoints binary, payload binary")
    coded = coded.withColumn(id_col, F.col(id_col).cast(dict(docs.dtypes)[id_col]))
    bounds = F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>")
    in_range = F.size(F.filter(bounds, lambda c: c <= F.col(id_col))) if cuts else F.lit(0)
    path = f"{shared_work_dir(spark)}/llm/token-files-{uuid.uuid4().hex}"
    (
        coded.withColumn("range", F.when(F.col(id_col).isNull(), 0).otherwise(in_range))
        .repartition(n_ranges, "range")
        .sortWithinPartitions("range", id_col)
        .write.partitionBy("range")
        .option("compression", "uncompressed")
        .parquet(f"{path}/blocks")
    )
    # An empty corpus has no blocks to read the columns from.
    spark.createDataFrame([], coded.withColumn("range", F.lit(0)).schema).coalesce(1).write.parquet(f"{path}/columns")
    code = pd.DataFrame({"id": np.flatnonzero(lengths), "length": lengths[lengths > 0]}).astype({"length": int})
    spark.createDataFrame(code, "id long, length int").coalesce(1).write.parquet(f"{path}/code")
    return path


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder of token files: id, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` are little-endian, 32 bits each, as is what the checksum covers.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"].to_numpy(int)] = code["length"]
    blocks = spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/blocks")
    id_col, id_type = blocks.dtypes[0]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        huffman = HuffmanCode(lengths)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some = batch.iloc[at : at + _ROWS]
                sizes = some["n_tokens"].to_numpy(np.int64)
                ids = huffman.decode(list(some["payload"]), list(some["checkpoints"]), sizes).astype("<u4", copy=False)
                each = [x.tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])]
                out = some[[id_col, "range", "n_tokens"]].assign(ids_crc32=list(map(zlib.crc32, each)))
                yield out.assign(ids=each) if with_ids else out

    schema = f"{id_col} string, range int, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    sizes = blocks.groupBy("range").agg(F.sum("n_tokens").alias("n"))
    # One row for each range of about eight million ids.
    before = sizes.select("range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("range").orderBy(id_col).rowsBetween(Window.unboundedPreceding, 0))
    decoded = blocks.withColumn(id_col, as_text(id_col)).mapInPandas(decode, schema).withColumn(id_col, F.col(id_col).cast(id_type)).withColumn("start", within - F.col("n_tokens"))
    return decoded.join(F.broadcast(before), "range").select(
        id_col, (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
