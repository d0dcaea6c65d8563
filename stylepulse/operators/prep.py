"""Table operators for preparing backtest inputs: spines, calendar factors, seeded draws.

Random steps use ``seeded_uniform``, a value hashed from a seed, a salt and a
row key, so a draw does not depend on partitioning or task retries.  None of
these operators collects data to the driver; the only driver-side values are
one-row aggregates (a total, a maximum, a few quantile bounds).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.functions.expressions import seeded_uniform

RULE_ATTRIBUTES = ("brand", "category", "gender", "silhouette", "color")

# Calendar of the weekly job: day 0 and the length of the period in days.
CALENDAR_ORIGIN = dt.date(2026, 2, 2)
CALENDAR_SPAN_DAYS = 216
# Promotion peaks as day numbers, their height and their width in days.
PROMOTION_DAYS = (35, 80, 120, 165)
PROMOTION_HEIGHT = 0.40
PROMOTION_WIDTH = 6.0


def ramp_start_day(span_days: int = CALENDAR_SPAN_DAYS, share: float = 0.45) -> int:
    """Day on which demand starts to ramp: ``share`` of the period, rounded down."""
    return int(share * span_days)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def weekly_spine(entities: DataFrame, start, end, key: str = "product_id", week: str = "week_start") -> DataFrame:
    """One row per distinct non-NULL entity and Monday from the first Monday on/after ``start`` to ``end``.

    Each entity row generates its own Mondays, so there is no join.
    """
    start, end = _as_date(start), _as_date(end)
    first_monday = start + dt.timedelta(days=(7 - start.weekday()) % 7)
    ids = entities.select(key).filter(F.col(key).isNotNull()).distinct()
    if first_monday > end:
        return ids.select(key, F.lit(None).cast("date").alias(week)).filter(F.lit(False))
    mondays = F.sequence(F.lit(first_monday), F.lit(end), F.expr("INTERVAL 7 DAYS"))
    return ids.select(key, F.explode(mondays).alias(week))


def day_number(date: Column, origin=CALENDAR_ORIGIN) -> Column:
    """Days from ``origin`` to the date, as a BIGINT."""
    return F.datediff(date, F.lit(_as_date(origin))).cast("bigint")


def seasonality(t: Column) -> Column:
    """Weekly and yearly demand cycle: 1 + 0.15 sin(2 pi t / 7) + 0.10 sin(2 pi t / 365)."""
    td = t.cast("double")
    return 1.0 + 0.15 * F.sin(2 * math.pi * td / 7.0) + 0.10 * F.sin(2 * math.pi * td / 365.0)


def promotion(t: Column, days: Sequence[int] = PROMOTION_DAYS) -> Column:
    """1 plus a Gaussian bump of height 0.40 and width 6 days around each promotion day."""
    td = t.cast("double")
    out = F.lit(1.0)
    for c in days:
        out = out + PROMOTION_HEIGHT * F.exp(-0.5 * F.pow((td - float(c)) / PROMOTION_WIDTH, 2))
    return out


def ramp(t: Column, start_day: int) -> Column:
    """Slow rise after ``start_day``: 1 + min(0.8, 0.9 * max(0, t - start) / 30)."""
    td = t.cast("double")
    return F.when(
        t.isNotNull(), 1.0 + F.least(F.lit(0.8), 0.9 * F.greatest(F.lit(0.0), td - float(start_day)) / 30.0)
    )


def calendar_factors(
    df: DataFrame,
    date: str = "date",
    origin=CALENDAR_ORIGIN,
    promo_days: Sequence[int] = PROMOTION_DAYS,
    ramp_start: int | None = None,
) -> DataFrame:
    """One row per distinct non-NULL date: day number and seasonality, promotion and ramp factors."""
    start = ramp_start_day() if ramp_start is None else ramp_start
    dates = df.select(F.col(date).alias("date")).filter(F.col("date").isNotNull()).distinct()
    t = day_number(F.col("date"), origin)
    return dates.select(
        "date",
        t.alias("t"),
        seasonality(t).alias("seasonality"),
        promotion(t, promo_days).alias("promotion"),
        ramp(t, start).alias("ramp"),
    )


def tag_styles(products: DataFrame, rules: DataFrame, flagged_weight: float = 1.4) -> DataFrame:
    """Flag catalogue rows matching any watched rule on all five attributes; normalise draw weights.

    Repeated rules are collapsed first so a match is counted once; NULLs never
    match.  The weight total is a scalar subquery (one value), not a join.
    """
    watched = rules.select(*RULE_ATTRIBUTES).dropna().distinct().withColumn("_watched", F.lit(True))
    tagged = products.join(watched, list(RULE_ATTRIBUTES), "left")
    flagged = F.coalesce(F.col("_watched"), F.lit(False))
    weighted = tagged.select(
        "product_id",
        flagged.alias("is_flagged"),
        F.when(flagged, F.lit(flagged_weight)).otherwise(F.lit(1.0)).alias("weight"),
    )
    total = weighted.agg(F.sum("weight")).scalar()
    return weighted.withColumn("norm_weight", F.col("weight") / total)


def plant_cohort(
    products: DataFrame,
    rules: DataFrame,
    fraction: float = 0.015,
    seed: int = 7,
    key: str = "product_id",
    attributes: Sequence[str] = RULE_ATTRIBUTES,
) -> DataFrame:
    """Overwrite style attributes on a seeded, disjoint sample per rule.

    Rules are numbered ``r = 0, 1, ...`` by ``rule_id``; a row whose draw ``u``
    lies in ``[r * fraction, (r + 1) * fraction)`` takes rule ``r``'s
    attributes, NULLs included.  The band is found arithmetically and joined
    on the rule number, an equi-join against the small rule list.
    """
    numbered = rules.withColumn("_r", (F.row_number().over(Window.orderBy("rule_id")) - 1).cast("bigint")).select(
        "_r", *[F.col(a).alias(f"_rule_{a}") for a in attributes]
    )
    u = seeded_uniform("cohort", key, seed)
    f = F.lit(fraction)
    with_u = products.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") / f).cast("bigint"))

    def in_band(r: Column) -> Column:
        return (r.cast("double") * f <= F.col("_u")) & (F.col("_u") < (r + 1).cast("double") * f)

    b = F.col("_b")
    band = F.when(in_band(b), b).when(in_band(b - 1), b - 1).when(in_band(b + 1), b + 1)
    with_band = with_u.withColumn("_band", band)
    joined = with_band.join(numbered, with_band["_band"] == numbered["_r"], "left")
    hit = F.col("_r").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col(f"_rule_{c}")).otherwise(F.col(c)).alias(c) if c in attributes else F.col(c)
            for c in products.columns
        ]
    )


def _cumulative_weights(items: DataFrame, key: str, weight: str, blocks: int) -> DataFrame:
    """Interval ``[_lo, _hi)`` of each item when weights are laid end to end in ``key`` order.

    Computed without a single-task window: rows are cut into about ``blocks``
    key ranges at approximate quantiles, each range gets its own running sum,
    and a small table of range totals (one row per range) supplies each
    range's offset.  An item's lower end is built from exactly the same sums
    as its predecessor's upper end, so neighbouring intervals share their
    boundary bit for bit: a draw falls into exactly one interval.
    """
    probs = [i / blocks for i in range(1, blocks)]
    # blocks - 1 cut points come to the driver: a bounded, one-row result
    cuts = items.agg(F.percentile_approx(key, probs, 10000).alias("_cuts")).first()["_cuts"] if probs else None
    if cuts is None:
        block = F.lit(0)
    else:
        cut_points = F.array(*[F.lit(c) for c in sorted(set(cuts))])
        block = F.size(F.filter(cut_points, lambda c: c <= F.col(key)))
    with_block = items.withColumn("_block", block)
    in_block = Window.partitionBy("_block").orderBy(key)
    running = with_block.withColumn(
        "_local", F.sum(weight).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "_local_prev",
        F.coalesce(F.sum(weight).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    )
    totals = running.groupBy("_block").agg(F.max_by("_local", key).alias("_block_total"))
    offsets = totals.select(
        "_block",
        F.coalesce(
            F.sum("_block_total").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        ).alias("_offset"),
    )
    placed = running.join(offsets, "_block")
    return placed.select(
        key,
        (F.col("_offset") + F.col("_local_prev")).alias("_lo"),
        (F.col("_offset") + F.col("_local")).alias("_hi"),
    )


def weighted_assign(
    rows: DataFrame,
    row_key: str,
    items: DataFrame,
    item_key: str = "product_id",
    weight: str = "norm_weight",
    salt: str = "assign",
    seed: int = 7,
    blocks: int = 64,
) -> DataFrame:
    """Draw one item per distinct non-NULL row key, with replacement, in proportion to weight.

    Items are summed per key and laid end to end in key order; item ``j`` owns
    ``[C(j-1), C(j))`` and the last item also takes draws at or above the total.
    The lookup is a bucketed range join: ``[0, 1)`` is cut into as many buckets
    as there are items, each interval is listed under the buckets it overlaps,
    and a draw meets only the intervals of its own bucket, so the join stays an
    equi-join without a cross product.
    """
    per_item = items.groupBy(item_key).agg(F.sum(weight).alias("_w"))
    cum = _cumulative_weights(per_item, item_key, "_w", blocks)
    n_items = per_item.count()
    buckets = max(1, n_items)
    last_key = per_item.agg(F.max(item_key)).scalar()
    lower = F.col("_lo")
    upper = F.when(F.col(item_key) == last_key, F.lit(float("inf"))).otherwise(F.col("_hi"))
    nb = F.lit(buckets)

    def bucket_of(x: Column) -> Column:
        return F.least(F.greatest(F.floor(x * nb), F.lit(0)), nb - 1).cast("bigint")

    intervals = cum.select(item_key, lower.alias("_lo"), upper.alias("_hi")).withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                bucket_of(F.col("_lo")),
                F.when(F.col("_hi") == float("inf"), nb - 1).otherwise(bucket_of(F.col("_hi"))).cast("bigint"),
            )
        ),
    )
    draws = (
        rows.select(row_key)
        .filter(F.col(row_key).isNotNull())
        .distinct()
        .withColumn("_u", seeded_uniform(salt, row_key, seed))
        .withColumn("_bucket", bucket_of(F.col("_u")))
    )
    matched = draws.join(intervals, "_bucket").filter((F.col("_lo") <= F.col("_u")) & (F.col("_u") < F.col("_hi")))
    return matched.select(row_key, item_key)


def sample_by_probability(
    events: DataFrame,
    key: str = "session_id",
    date: str = "date",
    seed: int = 7,
    origin=CALENDAR_ORIGIN,
    ramp_start: int | None = None,
) -> DataFrame:
    """Seeded Bernoulli samples of distinct (session, date): carting sessions, then a nested buyer subset.

    Keep probability ``p_cart`` rises with the ramp; buyers are drawn with
    ``p_buy``, which rises around promotions.  Both are computed on the row's
    own date, so no calendar join is needed.
    """
    start = ramp_start_day() if ramp_start is None else ramp_start
    pairs = events.select(key, date).filter(F.col(key).isNotNull() & F.col(date).isNotNull()).distinct()
    t = day_number(F.col(date), origin)
    p_cart = F.least(F.lit(0.16), F.greatest(F.lit(0.04), 0.075 + 0.030 * (ramp(t, start) - 1.0)))
    p_buy = F.least(F.lit(0.35), F.greatest(F.lit(0.12), 0.18 + 0.10 * (promotion(t) - 1.0)))
    drawn = pairs.select(key, date, p_cart.alias("p_cart"), p_buy.alias("_p_buy"))
    kept = drawn.filter(seeded_uniform("cart", key, seed) < F.col("p_cart"))
    return kept.select(key, date, "p_cart", (seeded_uniform("buy", key, seed) < F.col("_p_buy")).alias("is_buyer"))


def price_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Unit price = list price less the order discount, to 2 places; markdown = discount to 3 places."""
    lines = items.select("order_id", "product_id").join(orders.select("order_id", "discount_pct"), "order_id")
    priced = lines.join(products.select("product_id", "list_price"), "product_id")
    return priced.select(
        "order_id",
        "product_id",
        "list_price",
        "discount_pct",
        F.round(F.col("list_price") * (1.0 - F.col("discount_pct")), 2).alias("unit_price"),
        F.round(F.col("discount_pct"), 3).alias("markdown_pct"),
    )


def return_propensity(
    items: DataFrame,
    products: DataFrame,
    base_rates: DataFrame,
    default_rate: float = 0.12,
    markdown_effect: float = 0.25,
    cap: float = 0.6,
) -> DataFrame:
    """Per order line: the category's base return rate plus a markdown effect, clamped to [0, cap]."""
    lines = items.select("order_id", "product_id", "markdown_pct").join(
        products.select("product_id", "category"), "product_id"
    )
    rated = lines.join(base_rates.select("category", "base_rate"), "category", "left")
    base = F.coalesce(F.col("base_rate"), F.lit(default_rate))
    md = F.col("markdown_pct")
    prob = F.when(md.isNotNull(), F.least(F.lit(cap), F.greatest(F.lit(0.0), base + markdown_effect * md)))
    return rated.select("order_id", "product_id", "category", base.alias("base_rate"), prob.alias("return_probability"))


def merge_event_logs(logs: Sequence[DataFrame]) -> DataFrame:
    """Stack per-type event logs into one log, repeats kept (sort by ``ts`` only when writing)."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def split_event_log(events: DataFrame, types: Sequence[str] = ("page_view", "add_to_cart", "purchase")) -> list[DataFrame]:
    """Per-type logs of the exact event type spellings."""
    return [events.filter(F.col("event_type") == t) for t in types]
