"""The weekly job: ingest, marts, trend signals, extracts, and all of them end to end.

Each stage reads what the previous one stored, writes its own tables with
full replacement, and reports one summary row per table written.  A rerun,
or a rerun after a stop at any point, leaves the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.config import STYLE_KEY, TrendConfig
from stylepulse.operators import funnel, reconcile, reports, sales
from stylepulse.operators.backtest import trend_table
from stylepulse.sources import sinks
from stylepulse.sources.staging import stage_products, stage_receipts
from stylepulse.sources.tables import RAW_INPUTS, Inputs, missing_inputs, read_input
from stylepulse.sources.versions import TableChanges

log = logging.getLogger(__name__)

MART_NAMES = ("brand_weekly_funnel", "collection_health", "brand_weekly_performance", "style_weekly")
TREND_TABLE = "brand_trend_index"
EXTRACT_NAMES = ("brand_weekly_performance", "collection_health", "style_weekly", "brand_trend_index")
SNAPSHOT_REPORT = "trend_snapshot"
# Marts are written sorted by week within each file, so week-range slices skip row groups.
BY_WEEK = ["week_start"]
# Work table of the marts job: sessions per style cell, from which both funnels follow.
STYLE_COUNTS = "style_session_counts"


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def ingest_raw(spark: SparkSession, raw_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Copy the five raw inputs into the ``raw`` layer, typed by column name.

    All inputs are checked before anything is written, so a missing file
    fails the run without touching earlier copies.  Rows are copied as they
    are.  Returns (table_name, row_count).
    """
    missing = missing_inputs(raw_dir, RAW_INPUTS, fmt)
    if missing:
        raise FileNotFoundError(f"missing raw inputs in {raw_dir}: {', '.join(missing)}")
    with TableChanges(spark, root) as changes:
        stored = {name: changes.replace(read_input(spark, raw_dir, name, fmt), f"raw/{name}") for name in RAW_INPUTS}
        rows = [(name, df.count()) for name, df in stored.items()]
    return _summary(spark, rows, "table_name string, row_count bigint")


def raw_layer(spark: SparkSession, root: str) -> Inputs:
    """The stored raw tables, read like an input folder."""
    return _StoredInputs(spark, root)


class _StoredInputs(Inputs):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        return sinks.read_table(self.spark, self.folder, "raw", name)


def write_weekly_marts(raw: Inputs, keep: Callable[[DataFrame, str, str], DataFrame]) -> dict[str, DataFrame]:
    """The four weekly marts of the raw tables; ``keep(df, layer, name)`` stores each and returns the stored rows.

    The click log is scanned, joined and shuffled once: the sessions of every style
    cell are counted so that the counts also add up to the brand funnel's coarser
    cells.  The performance mart is built from the two marts it joins.
    """
    products = stage_products(raw.products)
    counts = keep(funnel.count_style_sessions(raw.web_events, raw.products), "work", STYLE_COUNTS)
    marts = {"brand_weekly_funnel": keep(funnel.group_funnel(counts, funnel.BRAND_FUNNEL_KEYS), "mart", "brand_weekly_funnel")}
    health = sales.collection_health(
        sales.collection_sales(sales.staged_order_lines(raw.shop_orders, raw.order_items), products),
        sales.collection_receipts(stage_receipts(raw.inventory_receipts), products),
    )
    marts["collection_health"] = keep(health, "mart", "collection_health")
    performance = sales.brand_weekly_performance(marts["brand_weekly_funnel"], marts["collection_health"])
    marts["brand_weekly_performance"] = keep(performance, "mart", "brand_weekly_performance")
    marts["style_weekly"] = keep(funnel.cell_funnel(counts, funnel.STYLE_FUNNEL_KEYS), "mart", "style_weekly")
    return marts


def build_weekly_marts(spark: SparkSession, raw: Inputs, root: str) -> DataFrame:
    """Write the brand funnel, collection health, brand performance and style funnel marts, all current at once.

    Returns (mart_name, row_count).
    """
    with TableChanges(spark, root) as changes:
        marts = write_weekly_marts(raw, lambda df, layer, name: changes.replace(df, f"{layer}/{name}", sort_by=BY_WEEK if layer == "mart" else None))
        rows = [(name, marts[name].count()) for name in MART_NAMES]
    return _summary(spark, rows, "mart_name string, row_count bigint")


def reconcile_raw(spark: SparkSession, raw: Inputs, health: DataFrame, root: str) -> DataFrame:
    """Store the raw rows that no mart counts, with the reason, as ``report/left_out_<table>``.

    ``health`` is the collection health mart.  Returns ``table_name``, ``outcome``,
    ``row_count`` and ``share`` (of the table's rows) for every outcome that occurs.
    """
    outcomes = {
        "web_events": reconcile.event_outcomes(raw.web_events, raw.products),
        "order_items": reconcile.line_outcomes(raw.order_items, raw.shop_orders, raw.products),
        "shop_orders": reconcile.order_outcomes(raw.shop_orders, raw.order_items, raw.products),
        "inventory_receipts": reconcile.receipt_outcomes(raw.inventory_receipts, raw.products, health),
    }
    rows = []
    with TableChanges(spark, root) as changes:
        for name, df in outcomes.items():
            changes.replace(df.filter(F.col("outcome") != reconcile.IN_MARTS), f"report/left_out_{name}")
            counts = df.groupBy("outcome").count().collect()  # at most four outcomes
            total = sum(r["count"] for r in counts)
            rows += [(name, r["outcome"], r["count"], r["count"] / total) for r in counts]
    return _summary(spark, rows, "table_name string, outcome string, row_count bigint, share double")


def compute_trend_signals(spark: SparkSession, root: str, cfg: TrendConfig = TrendConfig(), top_k: int = 12) -> DataFrame:
    """Score the stored style mart, store the trend table and the latest week's top-k report.

    Fails, writing nothing, when the style mart is empty.  Returns the stored
    trend table.
    """
    style = sinks.read_table(spark, root, "mart", "style_weekly")
    if style.isEmpty():
        raise RuntimeError("the style_weekly mart is empty; build the weekly marts first")
    with TableChanges(spark, root) as changes:
        stored = changes.replace(trend_table(style, STYLE_KEY, cfg=cfg), f"mart/{TREND_TABLE}", sort_by=BY_WEEK)
        report = changes.replace(reports.snapshot_report(stored, top_k), f"report/{SNAPSHOT_REPORT}")
    for row in report.orderBy("list", "rank").take(2 * top_k):
        log.info("trend snapshot %s #%s: %s", row["list"], row["rank"], row.asDict())
    return stored


def export_dashboard_extracts(spark: SparkSession, root: str, out_dir: str, single_file: bool = False) -> DataFrame:
    """Write the four dashboard extracts from the stored marts; returns (extract_name, row_count)."""
    rows = []
    for name in EXTRACT_NAMES:
        df = sinks.read_table(spark, root, "mart", name)
        path = sinks.write_extract(df, out_dir, name, single_file)
        rows.append((name, sinks.read_extract(spark, path, df.schema).count()))
    return _summary(spark, rows, "extract_name string, row_count bigint")


def run_end_to_end(
    spark: SparkSession, raw_dir: str, root: str, out_dir: str, fmt: str = "parquet", cfg: TrendConfig = TrendConfig()
) -> DataFrame:
    """Ingest, build the marts, store the trend table and write the extracts, in that order.

    Returns (layer, name, row_count) for every stored result.
    """
    raw_counts = ingest_raw(spark, raw_dir, root, fmt).collect()
    mart_counts = build_weekly_marts(spark, raw_layer(spark, root), root).collect()
    compute_trend_signals(spark, root, cfg)
    trend_rows = sinks.stored_row_count(spark, root, "mart", TREND_TABLE)
    export_counts = export_dashboard_extracts(spark, root, out_dir).collect()
    rows = [("raw", r[0], r[1]) for r in raw_counts]
    rows += [("mart", r[0], r[1]) for r in mart_counts] + [("mart", TREND_TABLE, trend_rows)]
    rows += [("export", r[0], r[1]) for r in export_counts]
    return _summary(spark, rows, "layer string, name string, row_count bigint")
