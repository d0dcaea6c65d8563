"""Versions of the stored tables under one root folder.

Data folders are written once and never changed.  A small file for each version,
``_versions/<number>.json``, says which folders each table consists of; readers
follow the highest number.  So a change of one table or of several is seen as a
whole or not at all, a write that stops half-way changes nothing, and results read
from an earlier version stay valid.

Folders of earlier versions stay until whoever runs the job removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "_versions"
#: Helper column by which a table is split into weeks on disk.
_WEEK = "_week"


def _place(spark: SparkSession, path: str):
    """A Hadoop path and the file system that Spark finds it in."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.sc().hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    place, store = _place(spark, path)
    return [s.getPath().getName() for s in store.listStatus(place)] if store.exists(place) else []


def latest_version(spark: SparkSession, root: str) -> tuple[int, dict[str, dict]]:
    """The number of the current version (0 if there is none) and its tables: schema and folders by part."""
    numbers = [int(name.split(".")[0]) for name in _names(spark, f"{root}/{_LOG}") if name.endswith(".json") and name[0] != "."]
    if not numbers:
        return 0, {}
    place, store = _place(spark, f"{root}/{_LOG}/{max(numbers):012d}.json")
    stream = store.open(place)
    try:
        return max(numbers), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, root: str, number: int, tables: dict[str, dict]) -> bool:
    """Makes a version current; False if another job has published this number first."""
    jvm = spark._jvm
    target, store = _place(spark, f"{root}/{_LOG}/{number:012d}.json")
    draft, _ = _place(spark, f"{root}/{_LOG}/.{uuid.uuid4().hex}.draft")
    stream = store.create(draft, False)
    stream.write(json.dumps(tables).encode())
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(store.getUri(), spark._jsc.sc().hadoopConfiguration())
    try:
        files.rename(store.makeQualified(draft), store.makeQualified(target), options)
    except Exception:
        if store.exists(target):
            return False
        raise
    return True


def read_parts(spark: SparkSession, root: str, table: dict, weeks: Collection[str] | None = None) -> DataFrame:
    """The rows of a table's folders; with ``weeks``, only of the parts of those weeks."""
    folders = [f"{root}/{folder}" for part, folder in table["parts"].items() if weeks is None or part.split("|")[-1] in weeks]
    schema = StructType.fromJson(table["schema"])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


class TableChanges:
    """Writes tables under ``root`` and makes them current together, when the ``with`` block ends without an error."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._base, self.tables = latest_version(spark, self.root)
        self._changed: dict[str, dict] = {}
        self._builds_on_base = False

    def __enter__(self) -> TableChanges:
        return self

    def __exit__(self, error, *_) -> None:
        if error is None:
            self.publish()

    def publish(self) -> None:
        """Makes all written tables current.

        Other tables keep what another job may have published meanwhile.  Weeks that
        were added to a table fit only the version that they were worked out from, so
        then such a job is an error.
        """
        number, tables = self._base, self.tables
        while self._changed and not _publish(self.spark, self.root, number + 1, tables | self._changed):
            number, tables = latest_version(self.spark, self.root)
            if self._builds_on_base:
                raise RuntimeError(f"another job has changed the tables under {self.root}; run this one again")
        self._changed = {}

    def _write(self, df: DataFrame, name: str, partition_by: list[str], sort_by: list[str] | None) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        writer = (df.sortWithinPartitions(*sort_by) if sort_by else df).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.root}/{folder}")
        return folder

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
        """Writes ``df`` as the whole of table ``name`` and returns the written rows."""
        folder = self._write(df, name, partition_by or [], sort_by)
        last = [c for c in df.columns if c in (partition_by or [])]
        schema = df.select(*[c for c in df.columns if c not in last], *last).schema
        return self._set(name, schema, {"": folder})

    def _set(self, name: str, schema: StructType, parts: dict[str, str]) -> DataFrame:
        self._changed[name] = {"schema": schema.jsonValue(), "parts": parts}
        return read_parts(self.spark, self.root, self._changed[name])

    def current(self, name: str) -> dict | None:
        """A table as it will be: schema and parts."""
        return self._changed.get(name) or self.tables.get(name)

    def put_weeks(self, df: DataFrame, name: str, week_col: str, source: str = "", instead_of: Collection[str] = ()) -> list[str]:
        """Adds ``df``, split by week, to table ``name``, in place of its parts of the weeks ``instead_of``; returns the weeks written.

        Parts are named ``source|week``; writing a source again replaces its parts.
        """
        self._builds_on_base = True
        # Rows of a week meet in few files; a large week is split.
        out = df.withColumn(_WEEK, F.col(week_col).cast("string")).hint("rebalance", _WEEK)
        folder = self._write(out, name, [_WEEK], None)
        found = {n.split("=", 1)[1]: f"{folder}/{n}" for n in _names(self.spark, f"{self.root}/{folder}") if n.startswith(f"{_WEEK}=")}
        table = self.current(name) or {"parts": {}}
        kept = {p: f for p, f in table["parts"].items() if p.split("|")[0] != source or (instead_of and p.split("|")[1] not in instead_of)}
        self._set(name, df.schema, kept | {f"{source}|{week}": f for week, f in found.items()})
        return sorted(found)
