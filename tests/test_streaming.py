"""Streaming marts: events arriving in several files, late and repeated, and a restart."""

from __future__ import annotations

import os

from compare import diff
from pyspark.sql import functions as F

from stylepulse.operators import funnel, sales
from stylepulse.sources.staging import stage_products
from stylepulse.sources.tables import Inputs
from stylepulse.streaming import funnels as sfunnels
from stylepulse.streaming import sales as ssales
from stylepulse.streaming.sources import read_stream

BRAND_CELL_SCHEMA = "week_start date, region string, brand string, category string, gender string"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_funnel_stream_survives_restart_and_late_repeats(spark, data_dir, scratch):
    src = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    # The click log is stored in arrival order; deliver it as three files in that order.
    events = src.web_events.coalesce(1).withColumn("_n", F.monotonically_increasing_id())
    n = events.count()
    inbox = os.path.join(scratch, "inbox")
    sink, ckpt = f"{scratch}/changes", f"{scratch}/checkpoint"

    def deliver(part, lo, hi, extra=None):
        rows = events.filter((F.col("_n") >= lo) & (F.col("_n") < hi))
        if extra is not None:
            rows = rows.unionByName(extra)
        rows.drop("_n").write.parquet(f"{inbox}/web_events.parquet/part={part}")

    def run():
        stream = read_stream(spark, inbox, "web_events")
        sfunnels.start_funnel_stream(stream, src.products, funnel.BRAND_FUNNEL_KEYS, sink, ckpt).awaitTermination()

    deliver(1, 0, n // 3)
    run()
    deliver(2, n // 3, 2 * n // 3)
    run()
    # Client retries: the last 300 events of the second file arrive again with the third.
    retries = events.filter((F.col("_n") >= 2 * n // 3 - 300) & (F.col("_n") < 2 * n // 3))
    deliver(3, 2 * n // 3, n, retries)
    run()
    run()  # a rerun with nothing new changes nothing
    got = sfunnels.current_funnel(spark, sink, funnel.BRAND_FUNNEL_KEYS, BRAND_CELL_SCHEMA)
    want = funnel.brand_weekly_funnel(src.web_events, src.products)
    assert diff(_rows(got.select(*want.columns)), _rows(want)) == ""


def test_sales_stream_matches_batch_when_lines_arrive_before_headers(spark, data_dir, scratch):
    src = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    inbox = os.path.join(scratch, "inbox")
    items, orders = src.order_items, src.shop_orders
    items.write.parquet(f"{inbox}/order_items.parquet/part=1")
    orders.filter(F.col("order_id") % 2 == 0).write.parquet(f"{inbox}/shop_orders.parquet/part=1")
    sink, ckpt = f"{scratch}/changes", f"{scratch}/checkpoint"

    def run():
        q = ssales.start_sales_stream(
            read_stream(spark, inbox, "shop_orders"), read_stream(spark, inbox, "order_items"), src.products, sink, ckpt
        )
        q.awaitTermination()

    run()
    orders.filter(F.col("order_id") % 2 == 1).write.parquet(f"{inbox}/shop_orders.parquet/part=2")
    run()
    got = ssales.current_collection_sales(spark, sink)
    want = sales.collection_sales(sales.staged_order_lines(orders, items), stage_products(src.products))
    assert diff(_rows(got.select(*want.columns)), _rows(want)) == ""


def test_sales_stream_in_many_batches_and_a_batch_that_runs_again(spark, data_dir, scratch):
    src = Inputs(spark, os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else f"{data_dir}/sf0.001")
    items, orders = src.order_items, src.shop_orders
    arrivals = f"{scratch}/arrivals"
    for n in range(4):
        new = ssales._one_stream(orders.filter(F.pmod(F.hash("order_id"), F.lit(4)) == n), items.filter(F.pmod(F.hash("product_id"), F.lit(4)) == 3 - n))
        for _ in range(1 + n % 2):  # every other batch runs twice
            partials = ssales.partial_sales(ssales.join_arrivals(new, n, arrivals), src.products)
            partials.write.mode("overwrite").parquet(f"{scratch}/changes/batch_id={n}")
    got = ssales.current_collection_sales(spark, f"{scratch}/changes")
    want = sales.collection_sales(sales.staged_order_lines(orders, items), stage_products(src.products))
    assert diff(_rows(got.select(*want.columns)), _rows(want)) == ""


def test_funnel_stream_counts_events_that_are_months_late(spark, data_dir, scratch):
    src = Inputs(spark, f"{data_dir}/sf0.001")
    arrivals = f"{scratch}/arrivals"
    for late in (False, True):
        src.web_events.filter((F.col("date") < "2026-06-01") == F.lit(late)).coalesce(1).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(src.web_events.schema).parquet(arrivals)
        sfunnels.start_funnel_stream(stream, src.products, funnel.BRAND_FUNNEL_KEYS, f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
    got = sfunnels.current_funnel(spark, f"{scratch}/sink", funnel.BRAND_FUNNEL_KEYS, BRAND_CELL_SCHEMA)
    expected = funnel.brand_weekly_funnel(src.web_events, src.products)
    assert diff(got.select(*expected.columns).collect(), expected.collect()) == ""
