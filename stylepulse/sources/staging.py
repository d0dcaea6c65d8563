"""Typed staging relations and the joins every mart starts from.

Staging never cleans: text keeps its case and spaces, repeated rows stay,
and late rows keep their stored dates.  Joins are plain inner equi-joins;
Spark picks broadcast or sort-merge from the catalogue's measured size and
adaptive execution splits a skewed join partition (one product draws about a
tenth of all clicks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.functions.expressions import week_start
from stylepulse.sources.tables import bind_by_name

PRODUCT_ATTRIBUTES = ("brand", "category", "gender", "collection", "silhouette", "color")


def stage_products(products: DataFrame) -> DataFrame:
    """Catalogue with typed id and price; the six text attributes as stored."""
    return bind_by_name(products, "products")


def stage_receipts(receipts: DataFrame) -> DataFrame:
    """Typed receipts; ``week_start`` is the stored delivery date, not moved to a Monday."""
    return bind_by_name(receipts, "inventory_receipts")


def stage_web_events(events: DataFrame) -> DataFrame:
    """Typed click log: ``date`` renamed ``event_date``, plus the Monday of that date.

    The week comes from the session's day, never from ``ts``, so an event after
    midnight stays in the week its session started.
    """
    e = bind_by_name(events, "web_events")
    return e.select(
        "ts",
        F.col("date").alias("event_date"),
        "user_id",
        "session_id",
        "region",
        "event_type",
        "product_id",
        week_start("date").alias("week_start"),
    )


def stage_order_headers(orders: DataFrame) -> DataFrame:
    """Typed order headers plus the Monday of the order's calendar date."""
    o = bind_by_name(orders, "shop_orders")
    return o.withColumn("week_start", week_start("order_ts"))


def stage_order_items(items: DataFrame) -> DataFrame:
    """Typed order lines, the six columns unchanged."""
    return bind_by_name(items, "order_items")


def order_lines(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines joined to their header on ``order_id``, with gross revenue per line.

    ``headers`` and ``items`` are staged relations.  A header stored twice
    doubles its lines; lines of unknown orders drop out.
    """
    joined = headers.join(items, "order_id")
    return joined.select(
        "order_id",
        "order_ts",
        "user_id",
        "region",
        "discount_pct",
        "week_start",
        "product_id",
        "quantity",
        "unit_price",
        "markdown_pct",
        "is_returned",
        (F.col("quantity").cast("double") * F.col("unit_price")).alias("gross_revenue"),
    )


def enrich_with_products(fact: DataFrame, products: DataFrame, attributes=PRODUCT_ATTRIBUTES + ("list_price",)) -> DataFrame:
    """Inner join of a fact table to the staged catalogue on ``product_id``.

    Facts whose product is NULL or unknown drop out; a re-listed product
    matches once per listing row.
    """
    p = products.select("product_id", *attributes)
    return fact.join(p, "product_id")


def events_with_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """Staged click log enriched with catalogue attributes (eight event columns first)."""
    e = stage_web_events(events)
    p = stage_products(products)
    return enrich_with_products(e, p).select(
        "ts",
        "event_date",
        "user_id",
        "session_id",
        "region",
        "event_type",
        "product_id",
        "week_start",
        *PRODUCT_ATTRIBUTES,
        "list_price",
    )


def register_staging(spark: SparkSession, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish the staging relations as temporary views and ``safe_divide`` for SQL users.

    ``raw`` maps input names to raw DataFrames.  Views: ``stg_products``,
    ``stg_inventory_receipts``, ``stg_web_events`` and ``stg_orders`` (order
    lines).  Nothing is materialised.
    """
    views = {
        "stg_products": stage_products(raw["products"]),
        "stg_inventory_receipts": stage_receipts(raw["inventory_receipts"]),
        "stg_web_events": stage_web_events(raw["web_events"]),
        "stg_orders": order_lines(stage_order_headers(raw["shop_orders"]), stage_order_items(raw["order_items"])),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION safe_divide(n DOUBLE, d DOUBLE) "
        "RETURNS DOUBLE RETURN try_divide(n, d)"
    )
    return views
