"""Snapshot reports, pooled rates and the tables behind each dashboard panel.

Pooled ("weighted") rates are ratios of sums, so they equal the rate of the
pooled rows; the marts' own ratio columns are kept for cell-level views.
Top-k lists use Spark's ``TakeOrderedAndProject`` (each task keeps only its
best k rows) and number the at most k survivors afterwards; windows without
a partition key only ever see those k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.config import STYLE_KEY
from stylepulse.functions.expressions import money_sum, safe_divide

TOP_COLUMNS = (*STYLE_KEY, "rank", "metric", "week_start", "trend_index", "traffic_sessions", "lead_time_weeks")


def latest_snapshot(index: DataFrame, as_of=None, week: str = "week_start") -> DataFrame:
    """Rows dated in the table-wide latest week (at or before ``as_of`` when given).

    The latest week is a scalar subquery, so no join or global window is needed.
    """
    scoped = index if as_of is None else index.filter(F.col(week) <= F.lit(as_of).cast("date"))
    latest = scoped.agg(F.max(week)).scalar()
    return scoped.filter(F.col(week) == latest)


def slice_mart(
    df: DataFrame,
    regions: Sequence[str] | None = None,
    genders: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    start=None,
    end=None,
    week: str = "week_start",
) -> DataFrame:
    """Dashboard filter: optional exact-match lists and an inclusive week range.

    Filters sit on stored marts and are pushed into the Parquet scan.
    """
    cond = F.lit(True)
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    if genders is not None:
        cond = cond & F.col("gender").isin(list(genders))
    if categories is not None:
        cond = cond & F.col("category").isin(list(categories))
    if start is not None:
        cond = cond & (F.col(week) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(week) <= F.lit(end).cast("date"))
    return df.filter(cond)


def _ranked_top(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based rank; only k rows ever meet in one task."""
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def _style_tiebreak() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in (*STYLE_KEY, "metric")]


def _latest_week_top(index: DataFrame, flag: str, score: Column, k: int, as_of=None) -> DataFrame:
    """Top ``k`` flagged rows of the table-wide latest week, in one ordered pass.

    Ordering by week (latest first), then flag (set first), then score puts
    the latest week's flagged rows at the head; its first row also carries
    the latest week itself.  So one ``TakeOrderedAndProject`` of k rows
    suffices, and the rows of earlier weeks or without the flag are dropped
    from those k afterwards.
    """
    rows = index if as_of is None else index.filter(F.col("week_start") <= F.lit(as_of).cast("date"))
    tiebreak = [score, *_style_tiebreak()]
    head = rows.orderBy(F.col("week_start").desc_nulls_last(), F.col(flag).desc(), *tiebreak).limit(k)
    latest = F.max("week_start").over(Window.partitionBy())
    kept = head.withColumn("_latest", latest).filter((F.col("week_start") == F.col("_latest")) & F.col(flag))
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(*tiebreak)).cast("bigint"))
    return ranked.select(*TOP_COLUMNS)


def top_emerging(index: DataFrame, k: int = 12, as_of=None) -> DataFrame:
    """Highest-scoring emerging rows of the latest week; both metrics compete in one list."""
    return _latest_week_top(index, "is_emerging", F.col("trend_index").desc_nulls_last(), k, as_of)


def top_fatiguing(index: DataFrame, k: int = 12, as_of=None) -> DataFrame:
    """Lowest-scoring fatiguing rows of the latest week; both metrics compete in one list."""
    return _latest_week_top(index, "is_fatiguing", F.col("trend_index").asc_nulls_last(), k, as_of)


def snapshot_report(index: DataFrame, k: int = 12, as_of=None) -> DataFrame:
    """Printable snapshot of both top-k lists as text: score to 2 places, whole sessions."""

    def fmt(top: DataFrame, name: str) -> DataFrame:
        score = F.col("trend_index")
        return top.select(
            F.lit(name).alias("list"),
            "rank",
            *STYLE_KEY,
            "metric",
            F.when(score.isNotNull(), F.format_string("%.2f", F.round(score, 2))).alias("trend_index"),
            F.when(F.col("traffic_sessions").isNotNull(), F.format_string("%.0f", F.col("traffic_sessions"))).alias(
                "traffic_sessions"
            ),
            F.coalesce(F.col("lead_time_weeks").cast("string"), F.lit("")).alias("lead_time_weeks"),
        )

    return fmt(top_emerging(index, k, as_of), "emerging").unionByName(fmt(top_fatiguing(index, k, as_of), "fatiguing"))


def emerging_radar(index: DataFrame) -> DataFrame:
    """Every emerging style week of both metrics, with traffic and score."""
    return index.filter(F.col("is_emerging")).select(*STYLE_KEY, "week_start", "metric", "traffic_sessions", "trend_index")


def fatigue_radar(index: DataFrame) -> DataFrame:
    """Every fatiguing style week of both metrics, with traffic and score."""
    return index.filter(F.col("is_fatiguing")).select(*STYLE_KEY, "week_start", "metric", "traffic_sessions", "trend_index")


def lead_time_histogram(index: DataFrame, keys: Sequence[str] = STYLE_KEY, bin_width: int = 1) -> DataFrame:
    """Number of series per lead-time bin, each series counted once."""
    series = index.filter(F.col("lead_time_weeks").isNotNull()).select(*keys, "lead_time_weeks").distinct()
    binned = series.select(F.floor(F.col("lead_time_weeks") / F.lit(bin_width)).cast("bigint").alias("lead_time_bin"))
    return binned.groupBy("lead_time_bin").agg(F.count(F.lit(1)).alias("series_count"))


def pooled_ratio(df: DataFrame, keys: Sequence[str], num: str, den: str, name: str, money: bool = False) -> DataFrame:
    """Per group: sums of ``num`` and ``den`` and their ratio (NULL when the divisor is NULL or 0).

    With ``money`` both sums are exact decimal sums (see ``money_sum``).
    """
    total = money_sum if money else F.sum
    sums = df.groupBy(*keys).agg(total(num).alias(num), total(den).alias(den))
    return sums.withColumn(name, safe_divide(num, den))


def weighted_atc_rate(perf: DataFrame, keys: Sequence[str] = ("region", "brand")) -> DataFrame:
    """Carting over viewing sessions, summed within each group."""
    return pooled_ratio(perf, keys, "atc_sessions", "traffic_sessions", "weighted_atc_rate")


def weighted_conversion_rate(perf: DataFrame, keys: Sequence[str] = ("region", "brand")) -> DataFrame:
    """Buying over viewing sessions, summed within each group."""
    return pooled_ratio(perf, keys, "purchase_sessions", "traffic_sessions", "weighted_conversion_rate")


def weighted_return_rate(health: DataFrame, keys: Sequence[str] = ("region", "category")) -> DataFrame:
    """Returned lines over units sold, summed within each group."""
    return pooled_ratio(health, keys, "units_returned", "units_sold", "weighted_return_rate")


def weighted_discount_dependency(health: DataFrame, keys: Sequence[str] = ("region", "category")) -> DataFrame:
    """Revenue of marked-down lines over gross revenue, summed within each group."""
    return pooled_ratio(health, keys, "revenue_discounted", "revenue_gross", "weighted_discount_dependency", money=True)


def kpi_strip(perf: DataFrame, health: DataFrame) -> DataFrame:
    """One row: traffic and pooled rates from brand performance; revenue and return rate from health.

    The two global aggregates are stacked and folded into one row, so no join is needed.
    """
    p = perf.agg(
        F.sum("traffic_sessions").alias("traffic_sessions"),
        F.sum("atc_sessions").alias("_atc"),
        F.sum("purchase_sessions").alias("_buy"),
    ).select("traffic_sessions", "_atc", "_buy", *[F.lit(None).cast(t).alias(c) for c, t in (("revenue", "double"), ("_ret", "bigint"), ("_sold", "bigint"))])
    h = health.agg(
        money_sum("revenue_gross").alias("revenue"),
        F.sum("units_returned").alias("_ret"),
        F.sum("units_sold").alias("_sold"),
    ).select(*[F.lit(None).cast(t).alias(c) for c, t in (("traffic_sessions", "bigint"), ("_atc", "bigint"), ("_buy", "bigint"))], "revenue", "_ret", "_sold")
    both = p.unionByName(h).agg(*[F.max(c).alias(c) for c in ("traffic_sessions", "_atc", "_buy", "revenue", "_ret", "_sold")])
    return both.select(
        "traffic_sessions",
        safe_divide("_atc", "traffic_sessions").alias("atc_rate"),
        safe_divide("_buy", "traffic_sessions").alias("conversion_rate"),
        "revenue",
        safe_divide("_ret", "_sold").alias("return_rate"),
    )


def brand_leaderboard(perf: DataFrame, k: int | None = None) -> DataFrame:
    """Brands by pooled conversion rate, best first, ranked 1, 2, 3, ... without ties.

    The ranking window runs over one row per brand (a catalogue attribute), never over facts.
    """
    brands = perf.groupBy("brand").agg(
        F.sum("traffic_sessions").alias("traffic_sessions"), F.sum("purchase_sessions").alias("purchase_sessions")
    )
    rated = brands.withColumn("conversion_rate", safe_divide("purchase_sessions", "traffic_sessions"))
    order = [F.col("conversion_rate").desc_nulls_last(), F.col("brand").asc_nulls_last()]
    if k is not None:
        rated = rated.orderBy(*order).limit(k)
    ranked = rated.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "brand", "traffic_sessions", "purchase_sessions", "conversion_rate")


def funnel_trend(perf: DataFrame) -> DataFrame:
    """Three session totals and two pooled rates per week."""
    sums = perf.groupBy("week_start").agg(
        F.sum("traffic_sessions").alias("traffic_sessions"),
        F.sum("atc_sessions").alias("atc_sessions"),
        F.sum("purchase_sessions").alias("purchase_sessions"),
    )
    return sums.withColumn("atc_rate", safe_divide("atc_sessions", "traffic_sessions")).withColumn(
        "conversion_rate", safe_divide("purchase_sessions", "traffic_sessions")
    )


def promo_sensitivity(perf: DataFrame, health: DataFrame, keys: Sequence[str] = ("brand",)) -> DataFrame:
    """Pooled conversion rate against pooled discount dependency, one point per key."""
    conv = pooled_ratio(perf, keys, "purchase_sessions", "traffic_sessions", "conversion_rate")
    dep = pooled_ratio(health, keys, "revenue_discounted", "revenue_gross", "discount_dependency", money=True)
    joined = conv.join(dep, list(keys), "left")
    return joined.select(*keys, "conversion_rate", "discount_dependency")


def sell_through_heatmap(health: DataFrame) -> DataFrame:
    """Sold over received by collection and week, counting each cell's receipts once.

    Every region's row repeats the cell's all-region receipts, so regions are
    collapsed first: sold is summed, received taken once.
    """
    cells = health.filter(F.col("units_received").isNotNull()).groupBy(
        "week_start", "brand", "category", "gender", "collection"
    ).agg(F.sum("units_sold").alias("units_sold"), F.max("units_received").alias("units_received"))
    heat = cells.groupBy("collection", "week_start").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("units_received").alias("units_received")
    )
    return heat.withColumn("sell_through", safe_divide("units_sold", "units_received"))


def markdown_dependency(health: DataFrame) -> DataFrame:
    """Pooled discount dependency by brand and collection."""
    return pooled_ratio(
        health, ("brand", "collection"), "revenue_discounted", "revenue_gross", "discount_dependency", money=True
    )


def returns_watchlist(health: DataFrame, min_units: int = 1, k: int = 25) -> DataFrame:
    """Brand, category and collection groups with the highest pooled return rate."""
    keys = ("brand", "category", "collection")
    rates = pooled_ratio(health, keys, "units_returned", "units_sold", "return_rate").filter(
        F.col("units_sold") >= min_units
    )
    order = [F.col("return_rate").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]]
    return _ranked_top(rates, order, k).select("rank", *keys, "units_sold", "units_returned", "return_rate")

