"""Session counts per style that also add up to the brand funnel, on made-up clicks."""

from __future__ import annotations

import datetime as dt

import pytest

from stylepulse.operators import funnel

EVENTS = "ts timestamp_ntz, date date, user_id bigint, session_id string, region string, event_type string, product_id bigint"
PRODUCTS = "product_id bigint, brand string, category string, gender string, collection string, silhouette string, color string, list_price double"


@pytest.fixture(scope="module")
def shop(spark):
    # Made up: product 1 is listed again in another color and in another brand, which is also the style of product 2.
    products = [
        (1, "A", "Tops", "W", "Core", "Slim", "Black", 10.0),
        (1, "A", "Tops", "W", "Core", "Slim", None, 10.0),
        (1, None, "Tops", "W", "Core", "Slim", "Black", 10.0),
        (2, None, "Tops", "W", "Resort", "Slim", "Black", 20.0),
        (3, "A", "Tops", "W", "Core", "Boxy", "Black", 30.0),
    ]
    clicks = [(s, t, p) for s in ("s1", "s2", None) for t in ("page_view", "purchase", "wishlist") for p in (1, 2, 3, 3) if (s, t, p) != ("s2", "page_view", 1)]
    day = dt.date(2025, 1, 6)
    events = [(dt.datetime(2025, 1, 6, 12), day, 1, s, region, t, p) for s, t, p in clicks for region in ("NA", None)]
    return spark.createDataFrame(events, EVENTS), spark.createDataFrame(products, PRODUCTS)


def _cells(df, keys):
    return {tuple(r[k] for k in keys): (r["traffic_sessions"], r["atc_sessions"], r["purchase_sessions"]) for r in df.collect()}


def test_style_counts_keep_listings_apart(shop):
    keys = funnel.STYLE_FUNNEL_KEYS
    counted = funnel.cell_funnel(funnel.count_style_sessions(*shop), keys)
    assert _cells(counted, keys) == _cells(funnel.style_weekly(*shop), keys)
    cells = _cells(counted.filter("region = 'NA'"), ("brand", "silhouette", "color"))
    assert cells == {
        ("A", "Slim", "Black"): (1, 0, 2),
        ("A", "Slim", None): (1, 0, 2),
        (None, "Slim", "Black"): (2, 0, 2),
        ("A", "Boxy", "Black"): (2, 0, 2),
    }


def test_style_counts_add_up_to_the_brand_funnel(shop):
    counts = funnel.count_style_sessions(*shop)
    keys = funnel.BRAND_FUNNEL_KEYS
    brands = _cells(funnel.group_funnel(counts, keys), keys)
    assert {(k[1], k[2]): v for k, v in brands.items()} == {(r, b): (2, 0, 2) for r in ("NA", None) for b in ("A", None)}
    assert brands == _cells(funnel.brand_weekly_funnel(*shop), keys)


def test_clicks_are_shuffled_before_they_are_grouped(shop):
    # Grouping a whole part of the click log at once would take memory by what the part holds unpacked.
    plan = funnel.style_weekly(*shop)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("REPARTITION_BY_COL")
    assert "Aggregate" in above and "Aggregate" not in below
