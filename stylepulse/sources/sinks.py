"""Stored tables and extracts.

A job's tables live under one root folder in layers, ``raw``, ``mart``,
``report``, ``dashboard`` and ``work`` (intermediate tables shared by several
marts).  Every write fully replaces the table, so a rerun after a failure leaves
the same tables and never appends, and results read before it stay valid (see
``stylepulse.sources.versions``).  Later stages read the stored tables back, which
also cuts the lineage between stages.  Extracts are headed CSV folders for BI tools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.sources.versions import TableChanges, latest_version, read_parts

LAYERS = ("raw", "mart", "report", "dashboard", "work")

# CSV options for extracts: quotes doubled inside quoted fields, text kept
# exactly (no trimming), NULL as an empty field, empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def table_name(layer: str, name: str) -> str:
    """Full name of a stored table."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{layer}/{name}"


def replace_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as the table ``layer/name`` under ``root``, in place of an earlier one; returns the stored rows.

    ``sort_by`` sorts each task's rows before writing (no shuffle), so Parquet
    row-group statistics on those columns are tight and filters on them skip
    whole row groups when the table is read.
    """
    with TableChanges(df.sparkSession, root) as changes:
        return changes.replace(df, table_name(layer, name), partition_by, sort_by)


def missing_tables(spark: SparkSession, root: str, layer: str, names: tuple[str, ...]) -> list[str]:
    """Those of the named tables that have not been stored."""
    _, tables = latest_version(spark, root.rstrip("/"))
    return [n for n in names if table_name(layer, n) not in tables]


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan a stored table as it is now; filters and projections on it reach the Parquet scan."""
    _, tables = latest_version(spark, root.rstrip("/"))
    if table_name(layer, name) not in tables:
        raise FileNotFoundError(f"no table {layer}/{name} is stored under {root}")
    return read_parts(spark, root.rstrip("/"), tables[table_name(layer, name)])


def stored_row_count(spark: SparkSession, root: str, layer: str, name: str) -> int:
    """Rows of a stored table (answered from Parquet footers)."""
    return read_table(spark, root, layer, name).count()


def write_extract(df: DataFrame, out_dir: str, name: str, single_file: bool = False) -> str:
    """Write a headed, comma-separated extract folder ``out_dir/name``, replacing an earlier one.

    Columns keep the DataFrame's order; NULLs are empty fields, dates
    ``YYYY-MM-DD``, booleans ``true``/``false``.  ``single_file`` gathers the
    extract into one part file for desktop tools and suits small extracts only.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_extract(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an extract back with a known schema (a ``StructType`` or DDL string, bound by position)."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    return spark.read.options(**opts).option("multiLine", "true").schema(schema).csv(path)


def write_sorted(df: DataFrame, path: str, order_by: str) -> str:
    """Write ``df`` globally sorted by ``order_by`` (range-partitioned, then sorted within each part)."""
    df.orderBy(F.col(order_by).asc_nulls_first()).write.mode("overwrite").parquet(path)
    return path
