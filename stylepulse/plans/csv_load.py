"""Loading a delivery of headed CSV files into typed raw tables, whole or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.sources.tables import INPUT_SCHEMAS, RAW_INPUTS, input_path, missing_inputs
from stylepulse.sources.versions import TableChanges

#: How a value must be written, beyond what a cast accepts.
_WRITTEN = {
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?",
    "bigint": r"[+-]?\d+",
}


def _files(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """The files of a table, by whether some field holds a line break: then a line has an odd number of quotes."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    found = lines.groupBy("file").agg(F.max(quotes % 2 == 1).alias("broken")).collect()  # a row for each file
    return {broken: sorted(r["file"] for r in found if r["broken"] == broken) for broken in (False, True)}


def _typed(name: str, table: str, kind: str) -> Column:
    """An empty field is null; one that does not fit its type is an error."""
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if kind == "string":
        return text.alias(name)
    fits = text.try_cast(kind).isNotNull() & (text.rlike(f"^{_WRITTEN[kind]}$") if kind in _WRITTEN else F.lit(True))
    wrong = F.raise_error(F.concat(F.lit(f"{table}.{name} must be {kind}, but a row has: "), text))
    return F.when(text.isNull() | fits, text.try_cast(kind)).otherwise(wrong.cast(kind)).alias(name)


def read_delivered_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a delivery, typed and bound by the names in its header.

    A file is read in several tasks, unless a line break in one of its fields makes
    that impossible.  Rows with too few or too many fields are an error.
    """
    path = input_path(folder, name, "csv")
    options = {"header": True, "escape": '"', "mode": "FAILFAST", "enforceSchema": False}
    header = spark.read.options(**options).csv(path).schema
    if absent := [c for c, _ in INPUT_SCHEMAS[name] if c not in header.names]:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    parts = [spark.read.options(**options, multiLine=broken).schema(header).csv(files) for broken, files in _files(spark, path).items() if files]
    rows = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    return rows.select(*[_typed(column, name, kind) for column, kind in INPUT_SCHEMAS[name]])


def _profile(table: str, df: DataFrame) -> DataFrame:
    """A row for each column: rows, nulls and different values.  Each column is scanned alone and counted by value."""
    columns = None
    for name in df.columns:
        values = df.groupBy(F.col(name).alias("value")).count()
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("count")))
        one = values.agg(*[F.coalesce(x, F.lit(0)).alias(n) for n, x in (("row_count", F.sum("count")), ("null_count", nulls), ("distinct_count", F.count("value")))])
        one = one.select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "*")
        columns = one if columns is None else columns.union(one)
    return columns


def load_csv_delivery(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load ``<table>.csv`` of the five inputs into the raw layer under ``root`` and describe every column.

    Fields are parted by commas; those with a comma, quote or line break are quoted,
    with inner quotes doubled.  An empty field is null, everything else is kept as it
    is.  A missing input fails the load before anything is written; a value that does
    not fit its type fails it too, and then all earlier raw tables stay.
    Returns ``table_name``, ``column_name``, ``row_count``, ``null_count`` and ``distinct_count``.
    """
    if missing := missing_inputs(folder, RAW_INPUTS, "csv"):
        raise FileNotFoundError(f"missing inputs in {folder}: {', '.join(missing)}")
    with TableChanges(spark, root) as changes:
        stored = {name: changes.replace(read_delivered_csv(spark, folder, name), f"raw/{name}") for name in RAW_INPUTS}
    report = None
    for name, df in stored.items():
        report = _profile(name, df) if report is None else report.union(_profile(name, df))
    return report
