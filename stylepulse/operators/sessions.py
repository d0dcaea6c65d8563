"""What click sessions tell about orders and products: an order's session, and products viewed together."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.functions.expressions import money_sum
from stylepulse.session import shared_work_dir

#: Minutes before an order in which its purchase click must lie; also the length of a time bucket.
LOOK_BACK_MINUTES = 5
#: Products of a session that are paired in one step; longer sessions take several, dealt out over all tasks.
BASKET_SLICE = 64
#: Pairs of products that one task counts and ranks, so that it can do so in memory.
PAIRS_A_TASK = 1_000_000


def _bucket(ts: Column) -> Column:
    """The day and the stretch of ``LOOK_BACK_MINUTES`` that a time falls in."""
    return F.struct(F.to_date(ts), F.hour(ts), F.floor(F.minute(ts) / LOOK_BACK_MINUTES))


def latest_purchase_click(orders: DataFrame, events: DataFrame) -> DataFrame:
    """``order_id``, ``session_id`` and ``purchase_ts`` of orders that follow a purchase click of their shopper.

    ``orders`` has one row for each ``order_id``.  Of the clicks up to
    ``LOOK_BACK_MINUTES`` before the order, both ends included, the latest counts;
    of clicks at the same time, the session that sorts first.

    Orders and clicks are put in one line by time, for each shopper and bucket, with
    every click also in the next bucket; each order then takes the last click before
    it.  So the work grows with the rows, however often a shopper orders and clicks.
    """
    clicks = events.filter("event_type = 'purchase' AND session_id IS NOT NULL AND user_id IS NOT NULL")
    clicks = clicks.groupBy("user_id", "ts").agg(F.min("session_id").alias("session_id"))
    step = F.make_dt_interval(mins=F.lit(LOOK_BACK_MINUTES))
    clicks = clicks.select("user_id", "ts", "session_id", F.explode(F.array(_bucket(F.col("ts")), _bucket(F.col("ts") + step))).alias("bucket"))
    asking = orders.filter("user_id IS NOT NULL").select("user_id", F.col("order_ts").alias("ts"), "order_id", _bucket(F.col("order_ts")).alias("bucket"))
    line = clicks.unionByName(asking, allowMissingColumns=True)
    # A click at the very time of the order comes before it.
    so_far = Window.partitionBy("user_id", "bucket").orderBy("ts", F.col("order_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    click = F.last(F.when(F.col("session_id").isNotNull(), F.struct("session_id", F.col("ts").alias("purchase_ts"))), ignorenulls=True).over(so_far)
    found = line.withColumn("click", click).filter(F.col("order_id").isNotNull() & (F.col("click.purchase_ts") >= F.col("ts") - step))
    return found.select("order_id", "click.*")


def link_orders_to_sessions(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """One row for each order: its shopper, the session of its purchase click, the time of that click, and its gross revenue.

    Copied headers count once, repeated lines each time.  Session and time are null
    for guests and for orders without a click; revenue is null without lines.
    """
    headers = orders.select("order_id", "order_ts", "user_id").dropDuplicates(["order_id"])
    revenue = items.groupBy("order_id").agg(money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue_gross"))
    linked = headers.join(latest_purchase_click(headers, events), "order_id", "left").join(revenue, "order_id", "left")
    return linked.select("order_id", "user_id", "session_id", "purchase_ts", "revenue_gross")


def session_baskets(views: DataFrame) -> DataFrame:
    """``products``, the sorted different products of each session; stored, as they are read several times.

    Views are shuffled once, by session: what is repeated is dropped where the
    session is put together.
    """
    views = views.select("session_id", "product_id").repartition("session_id").distinct()
    baskets = views.groupBy("session_id").agg(F.array_sort(F.collect_list("product_id")).alias("products")).select("products")
    path = f"{shared_work_dir(views.sparkSession)}/sessions/baskets-{uuid.uuid4().hex}"
    baskets.write.parquet(path)
    return views.sparkSession.read.schema(baskets.schema).parquet(path)


def shared_sessions(baskets: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``shared``: the sessions that hold both products, for ``a < b``.

    Each slice of a session's sorted products is paired with all that follows.  The
    tasks that count the pairs grow in number with the pairs, not in size.
    """
    size = F.size("products").cast("long")
    n_pairs = baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    tasks = max(baskets.sparkSession.sparkContext.defaultParallelism, int(n_pairs // PAIRS_A_TASK) + 1)
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(BASKET_SLICE))
    slices = baskets.filter(size > 1).select("products", F.explode(starts).alias("start")).select(
        F.slice("products", F.col("start"), BASKET_SLICE).alias("these"), F.slice("products", F.col("start"), F.size("products")).alias("rest")
    )
    long = F.size("rest") > BASKET_SLICE
    dealt_out = slices.filter(long).repartition(F.xxhash64("these", F.size("rest")))
    pairs = slices.filter(~long).unionByName(dealt_out).select(F.explode("these").alias("a"), "rest").select("a", F.explode("rest").alias("b"))
    return pairs.filter("a < b").repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def products_viewed_together(events: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` others most like it by shared sessions: ``shared_sessions`` over the sessions that view either.

    Only page views in named sessions and products of the catalogue count, each
    product once per session.  Equal similarities are ordered by product.
    """
    known = products.select("product_id").distinct()
    viewed = events.filter("event_type = 'page_view' AND session_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = session_baskets(viewed.join(known, "product_id", "left_semi"))
    shared = shared_sessions(baskets)
    # One row for each product of the catalogue.
    sessions = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    of_a, of_b = (sessions.select(F.col("product_id").alias(c), F.col("n").alias(f"n_{c}")) for c in "ab")
    alike = shared.join(of_a, "a").join(of_b, "b").withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    both = F.inline(F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")]))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    ranked = alike.select("shared", "similarity", both).withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("product_id", "rank", "other_product_id", F.col("shared").alias("shared_sessions"), "similarity")
