"""Stock cover: estimated units on hand and weeks of cover per collection and week.

Sell-through in the collection mart compares a week's sales with the same
week's deliveries only.  Stock cover carries stock forward instead: on hand
at the end of a week is everything delivered minus everything sold so far in
the cell, and weeks of cover divide it by the recent weekly sales rate.
There is no opening stock in the inputs, so on-hand figures start from zero
at the cell's first activity and can turn negative where deliveries are
missing from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.functions.expressions import safe_divide, week_start
from stylepulse.operators.trend import add_missing_weeks

CELL = ("brand", "category", "gender", "collection")


def weekly_units(headers: DataFrame, items: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold (all regions) and received per collection cell and Monday, from staged tables.

    Every unit counts once: copies of an order header are one order, and a
    product listed several times belongs to its last listing by brand,
    category, gender and collection.  Products without one of these form cells
    of their own.  Deliveries dated on another weekday count in their own week.
    """
    orders = headers.groupBy("order_id").agg(F.min("week_start").alias("week_start"))
    none = F.lit(0).cast("bigint")
    sold = items.join(orders, "order_id").select("product_id", "week_start", F.col("quantity").alias("units_sold"), none.alias("units_received"))
    received = receipts.select("product_id", week_start("week_start").alias("week_start"), none.alias("units_sold"), "units_received")
    units = [F.sum(c).alias(c) for c in ("units_sold", "units_received")]
    by_product = sold.unionByName(received).groupBy("product_id", "week_start").agg(*units)
    listing = products.groupBy("product_id").agg(F.max(F.struct(*CELL)).alias("cell")).select("product_id", "cell.*")
    return by_product.join(listing, "product_id").groupBy(*CELL, "week_start").agg(*units)


def stock_cover(weekly: DataFrame, rate_weeks: int = 4) -> DataFrame:
    """On hand and weeks of cover per cell and calendar week, first to last active week of the cell.

    Every Monday between a cell's first and last active week gets a row
    (missing weeks sold and received nothing).  ``weeks_of_cover`` is on hand
    over the mean weekly sales of the current and ``rate_weeks - 1`` previous
    weeks; NULL when that rate is 0.
    """
    cells = list(CELL)
    units = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units_sold", "units_received")]
    filled = add_missing_weeks(weekly, cells, fill={"units_sold": 0, "units_received": 0}).select(*cells, "week_start", *units)
    w = Window.partitionBy(*cells).orderBy("week_start")
    to_date = w.rowsBetween(Window.unboundedPreceding, 0)
    on_hand = F.sum("units_received").over(to_date) - F.sum("units_sold").over(to_date)
    rate = F.avg(F.col("units_sold").cast("double")).over(w.rowsBetween(-(rate_weeks - 1), 0))
    out = filled.select(*cells, "week_start", "units_sold", "units_received", on_hand.alias("on_hand"), rate.alias("weekly_sales_rate"))
    return out.withColumn("weeks_of_cover", safe_divide("on_hand", "weekly_sales_rate"))
