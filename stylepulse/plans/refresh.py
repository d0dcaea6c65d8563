"""Keeping the stored marts current: each delivery rebuilds only the weeks it touches.

Raw rows are stored in parts named by delivery and week.  The marts are stored by
week too.  A delivery's events, orders and receipts say which weeks change; those
weeks are built again from the raw parts of the same weeks, and all other files stay
where they are.  Raw parts and marts become current together, so a job that stops
half-way leaves the tables as they were and can simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.functions.expressions import week_start
from stylepulse.plans.jobs import MART_NAMES, write_weekly_marts
from stylepulse.sources.tables import Inputs, bind_by_name
from stylepulse.sources.versions import TableChanges, latest_version, read_parts

#: The date that puts a row of a raw table into a week. Order lines have none and are stored by delivery alone.
WEEK_DATES = {"web_events": "date", "shop_orders": "order_ts", "inventory_receipts": "week_start"}
HISTORY = "history"
_WEEK = "part_week"


class _RawWeeks(Inputs):
    """The raw tables as they will be after the changes, cut down to some weeks."""

    def __init__(self, changes: TableChanges, weeks: list[str]):
        super().__init__(changes.spark, changes.root)
        self._changes, self._weeks = changes, weeks

    def __getitem__(self, name: str) -> DataFrame:
        rows = read_parts(self.spark, self.folder, self._changes.current(f"raw/{name}"), self._weeks if name in WEEK_DATES else None)
        return bind_by_name(rows, name)


def _is_monday(day: str) -> bool:
    return dt.date.fromisoformat(day).weekday() == 0


def _add_rows(changes: TableChanges, delivery: Mapping[str, DataFrame], source: str) -> list[str]:
    """Writes a delivery's raw rows; returns the weeks that it touches."""
    touched = set()
    for name, day in WEEK_DATES.items():
        # Receipts count for a week only if they are dated on its Monday.
        week = F.col(day) if name == "inventory_receipts" else week_start(day)
        weeks = changes.put_weeks(delivery[name].withColumn(_WEEK, week), f"raw/{name}", _WEEK, source)
        touched |= {w for w in weeks if _is_monday(w)}
    changes.put_weeks(delivery["order_items"].withColumn(_WEEK, F.lit("all")), "raw/order_items", _WEEK, source)
    return sorted(touched)


def _build_weeks(changes: TableChanges, weeks: list[str]) -> None:
    def keep(df: DataFrame, layer: str, name: str) -> DataFrame:
        if layer != "mart":
            return changes.replace(df, f"{layer}/{name}")
        changes.put_weeks(df, f"mart/{name}", "week_start", instead_of=weeks)
        return read_parts(changes.spark, changes.root, changes.current(f"mart/{name}"), weeks)

    write_weekly_marts(_RawWeeks(changes, weeks), keep)


def start_marts(spark: SparkSession, history: Mapping[str, DataFrame], root: str) -> None:
    """Store the raw tables and build all weeks of the four marts, in place of earlier ones under ``root``.

    ``history`` maps the five raw table names to their rows.
    """
    with TableChanges(spark, root) as changes:
        changes.tables = {}
        changes.replace(history["products"], "raw/products")
        _build_weeks(changes, _add_rows(changes, history, HISTORY))


def add_delivery(spark: SparkSession, delivery: Mapping[str, DataFrame], root: str, delivery_id: str) -> list[str]:
    """Add a delivery of events, orders with their lines, and receipts; returns the weeks that it touches.

    A delivery that comes again under its id takes the place of the first one, so
    nothing is counted twice.  The catalogue stays as stored: a new one changes all
    weeks and needs ``start_marts``.
    """
    with TableChanges(spark, root) as changes:
        if "raw/web_events" not in changes.tables:
            raise RuntimeError(f"no marts are stored under {root}; run start_marts first")
        before = _weeks_of(changes.tables, delivery_id)
        touched = _add_rows(changes, delivery, delivery_id)
        _build_weeks(changes, sorted({*before, *touched}))
    return touched


def _weeks_of(tables: dict[str, dict], source: str) -> list[str]:
    """The weeks that a stored delivery touches."""
    parts = [part.split("|") for name in WEEK_DATES for part in tables[f"raw/{name}"]["parts"]]
    return sorted({week for own, week in parts if own == source and _is_monday(week)})


def refresh_report(spark: SparkSession, root: str, delivery_id: str) -> DataFrame:
    """One row for each mart and week: ``mart_name``, ``week_start``, ``row_count``, and whether the delivery touches the week."""
    _, tables = latest_version(spark, root.rstrip("/"))
    touched = F.col("week_start").cast("string").isin(_weeks_of(tables, delivery_id))
    counted = [read_parts(spark, root, tables[f"mart/{m}"]).groupBy("week_start").count().select(F.lit(m).alias("mart_name"), "*") for m in MART_NAMES]
    every = counted[0]
    for other in counted[1:]:
        every = every.union(other)
    return every.select("mart_name", "week_start", F.col("count").alias("row_count"), touched.alias("is_refreshed"))
