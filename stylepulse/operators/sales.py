"""Weekly sales, receipts and collection health, and the brand performance mart.

Sales and receipts are aggregated separately and only then joined, so the
join is between two weekly aggregates rather than lines and deliveries.
Receipts carry no region: every region's sales row is joined to the
all-region receipts of its cell.  Join keys use plain equality, so NULL keys
never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.functions.expressions import money_sum, safe_divide
from stylepulse.operators.funnel import BRAND_FUNNEL_KEYS
from stylepulse.sources.staging import (
    enrich_with_products,
    order_lines,
    stage_order_headers,
    stage_order_items,
    stage_products,
    stage_receipts,
)

COLLECTION_KEYS = ("week_start", "region", "brand", "category", "gender", "collection")
RECEIPT_KEYS = ("week_start", "brand", "category", "gender", "collection")


def staged_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines of raw headers and raw lines (staging included)."""
    return order_lines(stage_order_headers(orders), stage_order_items(items))


def collection_sales(lines: DataFrame, products: DataFrame, markdown_cutoff: float = 0.05) -> DataFrame:
    """Units, revenue, discounted revenue, returned lines and mean markdown per collection cell.

    ``lines`` are order lines, ``products`` the staged catalogue.  Revenue is
    "discounted" when the line's markdown is strictly above ``markdown_cutoff``;
    ``units_returned`` sums the 0/1 return flag, so it counts lines.
    """
    enriched = enrich_with_products(lines, products, ("brand", "category", "gender", "collection"))
    gross = F.col("gross_revenue")
    return enriched.groupBy(*COLLECTION_KEYS).agg(
        F.sum("quantity").alias("units_sold"),
        money_sum(gross).alias("revenue_gross"),
        money_sum(F.when(F.col("markdown_pct") > markdown_cutoff, gross).otherwise(F.lit(0.0))).alias(
            "revenue_discounted"
        ),
        F.sum("is_returned").alias("units_returned"),
        F.avg("markdown_pct").alias("avg_markdown_pct"),
    )


def collection_receipts(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Units received per stored delivery date, brand, category, gender and collection."""
    enriched = enrich_with_products(receipts, products, ("brand", "category", "gender", "collection"))
    return enriched.groupBy(*RECEIPT_KEYS).agg(F.sum("units_received").alias("units_received"))


def collection_health(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Collection sales left-joined to same-week receipts, with three ratios.

    ``sell_through`` = sold / received, ``discount_dependency`` = discounted /
    gross revenue, ``return_rate`` = returned lines / units sold; each NULL
    when its divisor is NULL or 0.  Receipts without sales, or dated off a
    Monday, never appear.
    """
    joined = sales.join(receipts, list(RECEIPT_KEYS), "left")
    return joined.select(
        *COLLECTION_KEYS,
        "units_sold",
        "revenue_gross",
        "revenue_discounted",
        "units_returned",
        "avg_markdown_pct",
        "units_received",
        safe_divide("units_sold", "units_received").alias("sell_through"),
        safe_divide("revenue_discounted", "revenue_gross").alias("discount_dependency"),
        safe_divide("units_returned", "units_sold").alias("return_rate"),
    )


def collection_health_from_raw(
    orders: DataFrame, items: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Collection health straight from the raw tables."""
    p = stage_products(products)
    sales = collection_sales(staged_order_lines(orders, items), p)
    recv = collection_receipts(stage_receipts(receipts), p)
    return collection_health(sales, recv)


def brand_sales_rollup(health: DataFrame) -> DataFrame:
    """Collection health collapsed to (week, region, brand, category, gender).

    Four measures are summed; the three ratios are plain means of the
    collection ratios (means of ratios, not ratios of sums).
    """
    return health.groupBy(*BRAND_FUNNEL_KEYS).agg(
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue_gross").alias("revenue_gross"),
        money_sum("revenue_discounted").alias("revenue_discounted"),
        F.sum("units_returned").alias("units_returned"),
        F.avg("avg_markdown_pct").alias("avg_markdown_pct"),
        F.avg("discount_dependency").alias("discount_dependency"),
        F.avg("return_rate").alias("return_rate"),
    )


def brand_weekly_performance(funnel: DataFrame, health: DataFrame) -> DataFrame:
    """Brand funnel left-joined to its sales rollup, with revenue per buying session.

    Sales in cells without events drop out; cells without sales carry NULLs.
    """
    rollup = brand_sales_rollup(health)
    joined = funnel.join(rollup, list(BRAND_FUNNEL_KEYS), "left")
    return joined.select(
        *BRAND_FUNNEL_KEYS,
        "traffic_sessions",
        "atc_sessions",
        "purchase_sessions",
        "atc_rate",
        "conversion_rate",
        "units_sold",
        "revenue_gross",
        safe_divide("revenue_gross", "purchase_sessions").alias("revenue_per_purchase_session"),
        "discount_dependency",
        "return_rate",
        "avg_markdown_pct",
    )
