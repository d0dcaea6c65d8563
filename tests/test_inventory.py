"""Stock cover against a brute-force computation in pandas."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from stylepulse.operators.inventory import stock_cover, weekly_units
from stylepulse.plans import queries

CELL = ["brand", "category", "gender", "collection"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_cover_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    products = pd.read_parquet(os.path.join(path, "products.parquet"))
    orders = pd.read_parquet(os.path.join(path, "shop_orders.parquet"))
    items = pd.read_parquet(os.path.join(path, "order_items.parquet"))
    receipts = pd.read_parquet(os.path.join(path, "inventory_receipts.parquet"))

    # Copies of an order are one order; a product has one listing, its last.
    orders = orders.drop_duplicates("order_id")
    products = products.sort_values(CELL, ascending=False, na_position="last").drop_duplicates("product_id")
    products[CELL] = products[CELL].fillna("(none)")

    def monday(d):
        d = pd.Timestamp(d).date()
        return d - dt.timedelta(days=d.weekday())

    lines = orders.merge(items, on="order_id").merge(products, on="product_id")
    lines["week_start"] = lines["order_ts"].map(monday)
    sold = lines.groupby(CELL + ["week_start"], dropna=False)["quantity"].sum()
    recv = receipts.merge(products, on="product_id")
    recv["week_start"] = recv["week_start"].map(monday)
    got_recv = recv.groupby(CELL + ["week_start"], dropna=False)["units_received"].sum(min_count=1)

    expected = {}
    keys = set(k for k in list(sold.index) + list(got_recv.index) if not any(pd.isna(v) for v in k))
    cells = {k[:4] for k in keys}
    for cell in cells:
        weeks = sorted(k[4] for k in keys if k[:4] == cell)
        on_hand, history, week = 0, [], weeks[0]
        while week <= weeks[-1]:
            s = int(sold.get(cell + (week,), 0) or 0)
            r = got_recv.get(cell + (week,), 0)
            r = 0 if pd.isna(r) else int(r)
            on_hand += r - s
            history.append(s)
            rate = sum(history[-4:]) / len(history[-4:])
            cover = None if rate == 0 else on_hand / rate
            expected[cell + (week,)] = (s, r, on_hand, cover)
            week += dt.timedelta(days=7)

    rows = queries.stock_cover_weekly_query(spark, path).collect()
    got = {(*(r[c] or "(none)" for c in CELL), r.week_start): (r.units_sold, r.units_received, r.on_hand, r.weeks_of_cover) for r in rows}
    assert set(got) == set(expected)
    for k, (s, r, h, c) in expected.items():
        gs, gr, gh, gc = got[k]
        assert (gs, gr, gh) == (s, r, h), k
        assert (gc is None and c is None) or gc == pytest.approx(c, rel=1e-12), k


def test_every_unit_counts_once(spark):
    """A copied order, a product listed twice and one without a brand; a week without any activity between two others."""
    first, third = dt.date(2026, 3, 2), dt.date(2026, 3, 16)
    products = spark.createDataFrame(
        [(1, "A", "tops", "W", "S1"), (1, "B", "tops", "W", "S1"), (2, None, "tops", "W", "S1")],
        "product_id long, brand string, category string, gender string, collection string",
    )
    headers = spark.createDataFrame([(10, third), (10, third), (11, third)], "order_id long, week_start date")
    items = spark.createDataFrame([(10, 1, 3), (10, 2, 1), (11, 1, 1), (12, 1, 50)], "order_id long, product_id long, quantity long")
    receipts = spark.createDataFrame(
        [(1, first + dt.timedelta(days=2), 20), (2, third, 5)], "product_id long, week_start date, units_received long"
    )
    rows = stock_cover(weekly_units(headers, items, receipts, products)).collect()
    got = {(r.brand, r.week_start): (r.units_sold, r.units_received, r.on_hand) for r in rows}
    assert got == {
        ("B", first): (0, 20, 20),
        ("B", first + dt.timedelta(days=7)): (0, 0, 20),
        ("B", third): (4, 0, 16),
        (None, third): (1, 5, 4),
    }
