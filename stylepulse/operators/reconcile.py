"""What becomes of every raw row: whether it reaches the weekly marts, and if not, why.

Each function adds ``outcome`` to the rows of one raw table.  Keys are looked up in
tables that hold each key once, so no row is multiplied or lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions.expressions import week_start

IN_MARTS = "in_marts"
_CELL = ("brand", "category", "gender", "collection")


def _mark(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that is true where ``keys`` has their key and null elsewhere."""
    return rows.join(keys.distinct().withColumn(name, F.lit(True)), keys.columns, "left")


def _first_that_applies(df: DataFrame, columns: list[str], *reasons: tuple[str, Column]) -> DataFrame:
    outcome = F.lit(IN_MARTS)
    for name, applies in reversed(reasons):
        outcome = F.when(applies, name).otherwise(outcome)
    return df.select(*columns, outcome.alias("outcome"))


def event_outcomes(events: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks without a product, with one that the catalogue lacks, or in the marts."""
    marked = _mark(events, products.select("product_id"), "_known")
    return _first_that_applies(marked, events.columns, ("no_product", F.col("product_id").isNull()), ("unknown_product", F.col("_known").isNull()))


def line_outcomes(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines without a header, with an unknown product, or in the marts."""
    marked = _mark(_mark(items, orders.select("order_id"), "_ordered"), products.select("product_id"), "_known")
    return _first_that_applies(marked, items.columns, ("unknown_order", F.col("_ordered").isNull()), ("unknown_product", F.col("_known").isNull()))


def order_outcomes(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order headers without lines, with unknown products only, or in the marts."""
    lines = _mark(items.select("order_id", "product_id"), products.select("product_id"), "_known")
    marked = orders.join(lines.groupBy("order_id").agg(F.count("_known").alias("_known")), "order_id", "left")
    return _first_that_applies(marked, orders.columns, ("no_lines", F.col("_known").isNull()), ("unknown_product", F.col("_known") == 0))


def receipt_outcomes(receipts: DataFrame, products: DataFrame, sold_cells: DataFrame) -> DataFrame:
    """Receipts of unknown products, on other days than Monday, of cells without sales that week, or in the marts.

    ``sold_cells`` has the week and attributes of every row of the sales mart; missing attributes match nothing.
    """
    sold = products.select("product_id", *_CELL).join(sold_cells.select("week_start", *_CELL).distinct(), list(_CELL)).select("product_id", "week_start")
    marked = _mark(_mark(receipts, products.select("product_id"), "_known"), sold, "_sold")
    not_monday = F.col("week_start") != week_start("week_start")
    return _first_that_applies(marked, receipts.columns, ("unknown_product", F.col("_known").isNull()), ("not_monday", not_monday), ("no_sales", F.col("_sold").isNull()))
