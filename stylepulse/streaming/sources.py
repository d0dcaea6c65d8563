"""Streaming readers of the input tables, typed by column name like the batch readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stylepulse.sources.tables import bind_by_name, ddl, input_path, path_status


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream input ``name`` from ``folder``: new files in ``folder/name.parquet/`` as they arrive.

    When ``name.parquet`` is a single file rather than a folder, the stream
    watches ``folder`` for files of that name.
    """
    reader = spark.readStream.schema(ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = input_path(folder, name)
    status = path_status(path)
    if status is not None and status.isFile():
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    else:
        stream = reader.parquet(path)
    return bind_by_name(stream, name)
