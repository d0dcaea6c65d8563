"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.session import shared_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new folder in the shared work folder and reads it back.

    Later steps start from the files, so a lost executor costs only the tasks
    that it was running.  The folder stays: the result is read lazily from it.
    """
    path = f"{shared_work_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_text(id_col: str) -> Column:
    """An id on its way through pandas, which would round large numbers in a column where some are missing."""
    return F.col(id_col).cast("string").alias(id_col)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Keys that hold more than one in so many rows are hot: there are no more of them than that.
HOT_SHARE = 1000
#: Tasks over which the rows of a hot key are spread.
HOT_TASKS = 200


def join_spread(rows: DataFrame, counts: DataFrame, key: str, count_col: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``counts``, a stored table with one row for each ``key`` and the number of its rows.

    Rows of a hot key go to many tasks instead of one.  Rows without a key drop out.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    # Never more than HOT_SHARE rows.
    hot = counts.filter(F.col(count_col) * HOT_SHARE > total).select(F.col(key).alias("_hot"))
    # By content, so that a task that runs again deals its rows the same way.
    part, is_hot = F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_TASKS)), F.col("_hot").isNotNull()
    left = rows.join(F.broadcast(hot), rows[key] == F.col("_hot"), "left").withColumn("_part", F.when(is_hot, part).otherwise(0)).drop("_hot")
    copies = F.when(F.col(count_col) * HOT_SHARE > total, HOT_TASKS - 1).otherwise(0)
    right = counts.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), copies.cast("long"))))
    return left.join(right, [key, "_part"], how).drop("_part")
