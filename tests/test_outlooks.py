"""Forecasts, return risks, detector sweeps and the fate of raw rows, on made-up shops with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stylepulse.config import TrendConfig
from stylepulse.operators import backtest, forecast, reconcile, returns, trend
from stylepulse.operators.sweep import sweep_detector
from stylepulse.plans import queries
from stylepulse.sources.tables import ddl

MONDAY = dt.date(2026, 2, 2)


def week(i: int) -> dt.date:
    return MONDAY + dt.timedelta(days=7 * i)


def test_forecasts_are_means_of_the_best_number_of_weeks(spark):
    rng = random.Random(1)
    start = 20
    sold = {(b, i): rng.randrange(9) + 40 * (b == "steady") for b in ("steady", "noisy") for i in range(26) if rng.random() < 0.8}
    sold |= {("late", 22): 5, ("early", 0): 6}
    units = spark.createDataFrame([(b, week(i), n) for (b, i), n in sold.items()], "brand string, week_start date, units_sold long")

    def mean(b: str, end: int, n: int) -> float:
        return sum(sold.get((b, i), 0) for i in range(max(end - n, 0), end)) / min(n, end)

    brands = ("steady", "noisy", "early")
    misses = {n: sum((mean(b, t, n) - sold.get((b, t + k), 0)) ** 2 for b in brands for t in range(12, start - 3) for k in range(4)) for n in forecast.WEEKS}
    best = min(misses, key=misses.get)
    expected = {(b, week(start + k), round(mean(b, start, best), 9)) for b in brands for k in range(4)}
    got = forecast.forecast_units(units, ["brand"], week(start))
    assert {(r[0], r[1], round(r[2], 9)) for r in got.collect()} == expected
    beside = {(r["brand"], r["week_start"]): r["units_sold"] for r in forecast.compare_with_sales(got, units, ["brand"]).collect()}
    assert beside == {(b, w): sold.get((b, (w - MONDAY).days // 7), 0) for b, w, _ in expected}
    changed = units.withColumn("units_sold", F.when(F.col("week_start") >= week(start), 999).otherwise(F.col("units_sold")).cast("long"))
    assert {(r[0], r[1], round(r[2], 9)) for r in forecast.forecast_units(changed, ["brand"], week(start)).collect()} == expected
    assert forecast.forecast_units(units.filter("units_sold < 0"), ["brand"], week(start)).count() == 0


def _lines(spark, n: int, outcome):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        category, markdown = rng.choice(["Shoes", "Bags", None]), rng.choice([0.0, 0.3, None])
        ts = dt.datetime(2026, 6, 1) + dt.timedelta(hours=i % 1700)
        rows.append((i, i % 50, ts, outcome(rng, category, markdown), category, "W", "Core", markdown, 0.1, 0.0))
    return spark.createDataFrame(rows, "order_id long, product_id long, order_ts timestamp_ntz, is_returned long, category string, gender string, collection string, markdown_pct double, discount_pct double, several double")


def test_return_risks_are_learnt_from_older_lines(spark):
    chance = {"Shoes": 0.5, "Bags": 0.05, None: 0.2}
    lines = _lines(spark, 6000, lambda rng, c, m: int(rng.random() < chance[c]))
    start = dt.date(2026, 7, 6)
    scores = returns.score_return_risk(lines, start)
    new = lines.filter(F.col("order_ts") >= F.lit(start).cast("timestamp_ntz"))
    found = {r["category"]: r["p"] for r in new.join(scores, "order_id").groupBy("category").agg(F.avg("return_probability").alias("p")).collect()}
    assert scores.count() == new.count() and all(abs(found[c] - p) < 0.07 for c, p in chance.items())
    later = lines.withColumn("is_returned", F.when(F.col("order_ts") >= F.lit(start).cast("timestamp_ntz"), 1 - F.col("is_returned")).otherwise(F.col("is_returned")))
    again = {r["order_id"]: r["return_probability"] for r in returns.score_return_risk(later, start).collect()}
    assert all(math.isclose(again[r["order_id"]], r["return_probability"], abs_tol=1e-9) for r in scores.collect())


@pytest.mark.parametrize("outcome, expected", [(1, 1.0), (0, 0.0), (None, returns.ASSUMED_SHARE)])
def test_return_risks_without_two_outcomes(spark, outcome, expected):
    scores = returns.score_return_risk(_lines(spark, 1500, lambda *_: outcome), dt.date(2026, 7, 6)).collect()
    assert scores and {r["return_probability"] for r in scores} == {expected}


@pytest.mark.parametrize("name, limit", [("sf0.001", 1.1), ("sf0.1", 1.0)])
def test_return_risks_beat_the_plain_share(spark, data_dir, name, limit):
    folder = f"{data_dir}/{name}"
    rows = spark.read.parquet(f"{folder}/order_items.parquet").join(spark.read.parquet(f"{folder}/shop_orders.parquet").dropDuplicates(["order_id"]), "order_id")
    old = F.col("order_ts") < F.lit(queries.RETURN_RISK_START).cast("timestamp_ntz")
    share = rows.filter(old).agg(F.avg("is_returned")).first()[0]
    scores = queries.score_return_risk_query(spark, folder).groupBy("order_id", "product_id").agg(F.avg("return_probability").alias("p"))
    judged = rows.filter(~old).join(scores, ["order_id", "product_id"]).filter("is_returned IS NOT NULL").collect()

    def loss(chance) -> float:
        return -sum(math.log(chance(r) if r["is_returned"] else 1 - chance(r)) for r in judged) / len(judged)

    assert loss(lambda r: r["p"]) < limit * loss(lambda r: share)


def test_a_sweep_equals_a_backtest_for_each_setting(spark):
    rng = random.Random(4)
    rows = [(b, week(i), 0.1 + rng.random() / 20 + 0.08 * (i > 14 and b % 3 == 0), 300) for b in range(12) for i in range(28) if rng.random() < 0.95]
    rows += [(99, week(i), None, 5) for i in range(9)] + [(None, week(1), 0.1, 5)]
    weekly = spark.createDataFrame(rows, "brand int, week_start date, conversion_rate double, traffic_sessions long").cache()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sweep_detector(weekly, ["brand"]).collect()}
    assert len(got) == 27
    for b, r, t in [(12, 3, 1.5), (8, 2, 1.0), (16, 4, 2.0), (8, 4, 1.5)]:
        cfg = TrendConfig(baseline_weeks=b, recent_weeks=r, emerging_threshold=t)
        index = trend.trend_index(weekly, "conversion_rate", ["brand"], cfg=cfg).cache()
        naive = {x["brand"]: x["naive_trigger"] for x in backtest.moving_average_trigger(index, ["brand"], cfg=cfg).collect()}
        fired = {x["brand"]: x["index_trigger"] for x in backtest.index_trigger(index, ["brand"], threshold=t).collect()}
        leads = [naive[k] - fired[k] for k in naive if naive[k] is not None and fired[k] is not None]
        counts = (len(naive), sum(v is not None for v in fired.values()), sum(v is not None for v in naive.values()), len(leads), sum(x > 0 for x in leads))
        assert got[b, r, t][:5] == counts
        assert got[b, r, t][5] == (pytest.approx(sum(leads) / len(leads)) if leads else None)


def test_every_raw_row_has_one_outcome(spark):
    products = spark.createDataFrame([(1, "A", "Tops", "W", "Core", "", "", 1.0), (1, "B", "Tops", "W", "Core", "", "", 1.0), (2, None, "Tops", "W", "Core", "", "", 1.0)], ddl("products"))
    noon = dt.datetime(2026, 2, 2, 12)
    events = spark.createDataFrame([(noon, MONDAY, 1, "s", "NA", "page_view", p) for p in (1, 1, 9, None)], ddl("web_events"))
    orders = spark.createDataFrame([(i, noon, 1, "NA", 0.0) for i in (10, 10, 11, 12)], ddl("shop_orders"))
    items = spark.createDataFrame([(o, p, 1, 1.0, 0.0, 0) for o, p in [(10, 1), (10, 9), (12, 9), (77, 1)]], ddl("order_items"))
    receipts = spark.createDataFrame([(1, MONDAY, 5), (1, MONDAY, 5), (1, week(1), 5), (1, MONDAY + dt.timedelta(1), 5), (2, MONDAY, 5), (9, MONDAY, 5)], ddl("inventory_receipts"))
    sold = spark.createDataFrame([(MONDAY, "B", "Tops", "W", "Core"), (MONDAY, None, "Tops", "W", "Core")], "week_start date, brand string, category string, gender string, collection string")

    def outcomes(df):
        return sorted(r["outcome"] for r in df.collect())

    assert outcomes(reconcile.event_outcomes(events, products)) == ["in_marts", "in_marts", "no_product", "unknown_product"]
    assert outcomes(reconcile.line_outcomes(items, orders, products)) == ["in_marts", "unknown_order", "unknown_product", "unknown_product"]
    assert outcomes(reconcile.order_outcomes(orders, items, products)) == ["in_marts", "in_marts", "no_lines", "unknown_product"]
    assert outcomes(reconcile.receipt_outcomes(receipts, products, sold)) == ["in_marts", "in_marts", "no_sales", "no_sales", "not_monday", "unknown_product"]
