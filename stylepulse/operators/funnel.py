"""Weekly session funnels: distinct viewing, carting and buying sessions per cell.

The exact funnel marks the first click of every (cell, session, step) and counts
the marks.  Clicks are shuffled before anything is held in memory, and then
sorted, which can spill; so the memory of a task follows its share of the clicks
and not how well the click log is compressed.  The sessions of a cell are dealt
into a few parts, so a hot product's cell is spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.functions.expressions import safe_divide
from stylepulse.sources.staging import events_with_products, stage_products, stage_web_events

# Event types counted by the funnel, by step.
VIEW, CART, BUY = "page_view", "add_to_cart", "purchase"

BRAND_FUNNEL_KEYS = ("week_start", "region", "brand", "category", "gender")
STYLE_FUNNEL_KEYS = ("week_start", "region", "brand", "gender", "category", "silhouette", "color")
CATEGORY_REGION_KEYS = ("week_start", "region", "category")


def with_funnel_rates(counts: DataFrame) -> DataFrame:
    """Append cart and conversion rates; both divide by viewing sessions (NULL without views)."""
    return counts.withColumn("atc_rate", safe_divide("atc_sessions", "traffic_sessions")).withColumn(
        "conversion_rate", safe_divide("purchase_sessions", "traffic_sessions")
    )


STEP_COUNTS = {VIEW: "traffic_sessions", CART: "atc_sessions", BUY: "purchase_sessions"}
#: Parts that the sessions of a cell are dealt into.
CELL_PARTS = 4
_GROUP = "group_"


def count_sessions(events: DataFrame, keys: Sequence[str], group_keys: Sequence[str] | None = None) -> DataFrame:
    """Per cell of ``keys``: the sessions that reach each step (NULL sessions never count).

    ``group_keys``, some of the keys, make coarser cells.  Columns ``group_...`` count
    each session of a coarser cell in just one of the cells inside it, so that
    ``group_funnel`` gets the coarser funnel from them without the clicks.
    """
    group = list(group_keys or keys)
    finer = [k for k in keys if k not in group]
    step = F.coalesce(*[F.when(F.col("event_type") == name, F.lit(i)) for i, name in enumerate(STEP_COUNTS)]).cast("tinyint")
    part = F.pmod(F.xxhash64("session_id"), F.lit(CELL_PARTS)).cast("tinyint")
    clicks = events.select(*keys, "session_id", step.alias("_step"), part.alias("_part")).repartition(*group, "_part")
    # Sorted by a hash first, rows are compared by their text only where the hashes agree.
    same = [*group, "session_id", "_step"]
    clicks = clicks.withColumn("_hash", F.xxhash64(*same))
    w = Window.partitionBy("_hash", "_part", *same).orderBy(*(finer or ["_step"]))
    marked = clicks.select(*keys, "session_id", "_step", F.row_number().over(w).alias("_row"), F.rank().over(w).alias("_rank"))
    counts = []
    for i, name in enumerate(STEP_COUNTS.values()):
        reached = F.col("session_id").isNotNull() & (F.col("_step") == i)
        counts.append(F.count_if(reached & (F.col("_row") == F.col("_rank"))).alias(name))
        if group_keys:
            counts.append(F.count_if(reached & (F.col("_row") == 1)).alias(_GROUP + name))
    return marked.groupBy(*keys).agg(*counts)


def _number_styles(products: DataFrame) -> DataFrame:
    """Catalogue rows with numbers for their style and for their brand cell, which take less room than the text.

    Rows that share the attributes get the number of the lowest of them: its product,
    and its place among that product's rows, as a product may be listed again with
    other attributes.
    """
    attributes = {"style": STYLE_FUNNEL_KEYS[2:], "group": BRAND_FUNNEL_KEYS[2:]}
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(*attributes["style"]))
    listed = stage_products(products).filter("product_id IS NOT NULL").withColumn("_row", F.struct("product_id", place.alias("place")))
    for name, same in attributes.items():
        lowest = F.min("_row").over(Window.partitionBy(*same))
        listed = listed.withColumn("_lowest", lowest).withColumns({f"{name}_{part}": F.col(f"_lowest.{part}") for part in ("product_id", "place")})
    return listed


def count_style_sessions(events: DataFrame, products: DataFrame) -> DataFrame:
    """``count_sessions`` by style, with the brand funnel's cells as the coarser ones, over raw events and catalogue."""
    listed = _number_styles(products)
    style, group = (["style_product_id", "style_place"], ["group_product_id", "group_place"])
    clicks = stage_web_events(events).join(listed.select("product_id", *group, *style), "product_id")
    counts = count_sessions(clicks, ["week_start", "region", *group, *style], ["week_start", "region", *group])
    names = listed.select(*style, *STYLE_FUNNEL_KEYS[2:]).distinct()
    counted = [c for name in STEP_COUNTS.values() for c in (name, _GROUP + name)]
    return counts.join(names, style).select(*STYLE_FUNNEL_KEYS, *counted)


def cell_funnel(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The funnel of the cells that ``count_sessions`` has counted."""
    return with_funnel_rates(counts.select(*keys, *STEP_COUNTS.values()))


def group_funnel(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """The funnel of the coarser cells that ``count_sessions`` was given."""
    return with_funnel_rates(counts.groupBy(*group_keys).agg(*[F.sum(_GROUP + c).alias(c) for c in STEP_COUNTS.values()]))


def session_funnel(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact distinct sessions per step for every cell of ``keys`` present in ``events``.

    Steps are counted independently and in no order, so rates may exceed 1.
    Rows of other event types still create a cell (possibly all zeros); NULL
    keys form their own cells; NULL session ids are never counted.
    """
    return cell_funnel(count_sessions(events, keys), keys)


def approx_session_funnel(events: DataFrame, keys: Sequence[str], lg_config_k: int = 12) -> DataFrame:
    """Funnel with HyperLogLog session counts, for click logs too large to shuffle by session.

    One aggregation keyed by the cell alone, so no (cell, session) shuffle.
    The DataSketches HLL sketch keeps small cells as compact exact lists and
    only grows to ``2^lg_config_k`` registers for large ones, so memory per
    cell follows its sessions; at 12 the relative standard error is about
    1.6%.  A step without sessions counts exactly 0.
    """
    keys = list(keys)
    et = F.col("event_type")
    sid = F.col("session_id")

    def approx(step: str) -> Column:
        sketch = F.hll_sketch_agg(F.when(et == step, sid), lg_config_k)
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    counts = events.groupBy(*keys).agg(
        approx(VIEW).alias("traffic_sessions"),
        approx(CART).alias("atc_sessions"),
        approx(BUY).alias("purchase_sessions"),
    )
    return with_funnel_rates(counts)


def brand_weekly_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Funnel by week, region, brand, category and gender over raw events and catalogue."""
    return session_funnel(events_with_products(events, products), BRAND_FUNNEL_KEYS)


def style_weekly(events: DataFrame, products: DataFrame) -> DataFrame:
    """Funnel by week and the full style key (region, brand, gender, category, silhouette, color)."""
    return session_funnel(events_with_products(events, products), STYLE_FUNNEL_KEYS)


def category_region_weekly_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Funnel by week, region and category."""
    return session_funnel(events_with_products(events, products), CATEGORY_REGION_KEYS)


def brand_week_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Funnel by week and brand alone: a session counts once per brand and week."""
    return session_funnel(events_with_products(events, products), ("week_start", "brand"))


def approx_style_weekly(events: DataFrame, products: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Style weekly funnel with approximate session counts (same cells as ``style_weekly``)."""
    return approx_session_funnel(events_with_products(events, products), STYLE_FUNNEL_KEYS, lg_config_k)
