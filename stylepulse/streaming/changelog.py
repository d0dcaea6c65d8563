"""Exactly-once changelog sink for streaming marts.

Each micro-batch's rows are written to their own ``batch_id=N`` folder with
overwrite, so a batch retried after a failure replaces its own output and
never doubles it.  Readers fold the changelog into the current table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed) to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema) -> DataFrame:
    """All changelog rows with their ``batch_id`` (empty when nothing was written yet)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value of each key: the row of its highest ``batch_id`` (update-mode output)."""
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
