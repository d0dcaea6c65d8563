"""The weekly marts on a tiny made-up shop whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stylepulse.operators import funnel, reports, sales
from stylepulse.sources.staging import stage_products, stage_receipts

D = dt.date


def noon(d):
    return dt.datetime(d.year, d.month, d.day, 12)


@pytest.fixture(scope="module")
def shop(spark):
    # A made-up shop: three listings, nine click events, three orders.
    products = spark.createDataFrame(
        [
            (1, "A", "Tops", "W", "Resort", "Slim", "Black", 100.0),
            (2, "A", "Tops", "W", "Capsule", "Boxy", "Red", 200.0),
            (3, "B", "Bags", "U", "Resort", "Micro", "Pink", 300.0),
        ],
        "product_id bigint, brand string, category string, gender string, collection string, silhouette string, color string, list_price double",
    )
    receipts = spark.createDataFrame(
        [(1, D(2025, 1, 6), 10), (3, D(2025, 1, 6), 5)], "product_id bigint, week_start date, units_received bigint"
    )
    ev = [
        (D(2025, 1, 6), "s1", "NA", "page_view", 1),
        (D(2025, 1, 6), "s1", "NA", "page_view", 1),
        (D(2025, 1, 6), "s1", "NA", "page_view", 2),
        (D(2025, 1, 6), "s1", "NA", "add_to_cart", 1),
        (D(2025, 1, 6), "s1", "NA", "purchase", 1),
        (D(2025, 1, 12), "s2", "NA", "page_view", 1),
        (D(2025, 1, 7), "s3", "EU", "add_to_cart", 3),
        (D(2025, 1, 7), "s4", "NA", "page_view", 99),
        (D(2025, 1, 13), "s5", "NA", "wishlist", 1),
    ]
    events = spark.createDataFrame(
        [(noon(d), d, 1, s, r, t, p) for d, s, r, t, p in ev],
        "ts timestamp_ntz, date date, user_id bigint, session_id string, region string, event_type string, product_id bigint",
    )
    orders = spark.createDataFrame(
        [(1, noon(D(2025, 1, 6)), 1, "NA", 0.0), (2, noon(D(2025, 1, 8)), 1, "EU", 0.0), (3, noon(D(2025, 1, 9)), 1, "NA", 0.0)],
        "order_id bigint, order_ts timestamp_ntz, user_id bigint, region string, discount_pct double",
    )
    items = spark.createDataFrame(
        [(1, 1, 2, 95.0, 0.05, 1), (1, 2, 1, 160.0, 0.20, 0), (2, 1, 1, 90.0, 0.10, 0)],
        "order_id bigint, product_id bigint, quantity bigint, unit_price double, markdown_pct double, is_returned bigint",
    )
    health = sales.collection_health(
        sales.collection_sales(sales.staged_order_lines(orders, items), stage_products(products)),
        sales.collection_receipts(stage_receipts(receipts), stage_products(products)),
    )
    bwf = funnel.brand_weekly_funnel(events, products)
    return {"events": events, "products": products, "health": health, "funnel": bwf,
            "perf": sales.brand_weekly_performance(bwf, health)}


def test_brand_performance(shop):
    rows = {(r.week_start, r.region, r.brand): r for r in shop["perf"].collect()}
    assert len(rows) == 3
    a = rows[(D(2025, 1, 6), "NA", "A")]
    assert (a.traffic_sessions, a.atc_sessions, a.purchase_sessions) == (2, 1, 1)
    assert (a.atc_rate, a.conversion_rate, a.units_sold, a.revenue_gross) == (0.5, 0.5, 3, 350.0)
    assert a.revenue_per_purchase_session == 350.0
    assert a.discount_dependency == pytest.approx(0.5)
    assert a.return_rate == pytest.approx(0.25)
    assert a.avg_markdown_pct == pytest.approx(0.125)
    b = rows[(D(2025, 1, 6), "EU", "B")]
    assert (b.traffic_sessions, b.atc_sessions, b.purchase_sessions, b.atc_rate, b.units_sold) == (0, 1, 0, None, None)
    w = rows[(D(2025, 1, 13), "NA", "A")]
    assert (w.traffic_sessions, w.atc_sessions, w.purchase_sessions, w.conversion_rate, w.revenue_gross) == (0, 0, 0, None, None)


def test_collection_health(shop):
    rows = {(r.region, r.collection): r for r in shop["health"].collect()}
    assert set(rows) == {("NA", "Resort"), ("NA", "Capsule"), ("EU", "Resort")}
    r = rows[("NA", "Resort")]
    assert (r.units_sold, r.revenue_gross, r.revenue_discounted, r.units_returned, r.units_received) == (2, 190.0, 0.0, 1, 10)
    assert (r.sell_through, r.discount_dependency, r.return_rate) == (0.2, 0.0, 0.5)
    c = rows[("NA", "Capsule")]
    assert (c.units_received, c.sell_through, c.discount_dependency, c.return_rate) == (None, None, 1.0, 0.0)
    e = rows[("EU", "Resort")]
    assert (e.units_received, e.sell_through) == (10, 0.1)


def test_style_weekly_counts_a_session_in_each_style(shop):
    style = funnel.style_weekly(shop["events"], shop["products"])
    assert style.count() == 4
    views = style.filter((F.col("week_start") == D(2025, 1, 6)) & (F.col("region") == "NA") & (F.col("brand") == "A"))
    assert views.agg(F.sum("traffic_sessions")).first()[0] == 3


def test_pooled_rates_and_heatmap(shop):
    na = reports.weighted_discount_dependency(shop["health"]).filter(F.col("region") == "NA").first()
    assert na.weighted_discount_dependency == pytest.approx(160 / 350)
    rr = reports.weighted_return_rate(shop["health"]).filter(F.col("region") == "NA").first()
    assert rr.weighted_return_rate == pytest.approx(1 / 3)
    heat = {r.collection: r for r in reports.sell_through_heatmap(shop["health"]).collect()}
    assert (heat["Resort"].units_sold, heat["Resort"].units_received) == (3, 10)
    assert heat["Resort"].sell_through == pytest.approx(0.3)
    kpi = reports.kpi_strip(shop["perf"], shop["health"]).collect()
    assert len(kpi) == 1 and kpi[0].revenue == 440.0 and kpi[0].traffic_sessions == 2


def test_exact_and_approximate_funnels_agree_on_small_counts(shop):
    exact = funnel.style_weekly(shop["events"], shop["products"])
    approx = funnel.approx_style_weekly(shop["events"], shop["products"])
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, approx.collect()))
