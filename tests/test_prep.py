"""Seeded preparation steps give the same rows whatever the partitioning, and keep their invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stylepulse.operators import prep
from stylepulse.sources.tables import Inputs


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Inputs(spark, os.path.join(data_dir, "sf0.001"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _reshuffled(df):
    return df.repartition(7).orderBy(F.rand(11))


def test_draws_ignore_partitioning(src):
    rules = src.style_rules
    assert _rows(prep.plant_cohort(src.products, rules)) == _rows(prep.plant_cohort(_reshuffled(src.products), rules))
    assert _rows(prep.sample_by_probability(src.web_events)) == _rows(
        prep.sample_by_probability(_reshuffled(src.web_events))
    )
    tags = prep.tag_styles(src.products, rules)
    first = prep.weighted_assign(src.web_events, "session_id", tags)
    again = prep.weighted_assign(_reshuffled(src.web_events), "session_id", prep.tag_styles(_reshuffled(src.products), rules))
    assert _rows(first) == _rows(again)


def test_weighted_assign_gives_each_session_one_known_product(src):
    tags = prep.tag_styles(src.products, src.style_rules)
    out = prep.weighted_assign(src.web_events, "session_id", tags)
    sessions = src.web_events.filter(F.col("session_id").isNotNull()).select("session_id").distinct().count()
    assert out.count() == sessions == out.select("session_id").distinct().count()
    assert out.join(tags.select("product_id").distinct(), "product_id", "left_anti").count() == 0


def test_sample_probabilities_weights_and_cohort_rows(src):
    sample = prep.sample_by_probability(src.web_events)
    assert sample.filter(F.col("p_cart").isNull()).count() == 0
    flags = prep.tag_styles(src.products, src.style_rules)
    total = flags.agg(F.sum("norm_weight")).first()[0]
    assert total == pytest.approx(1.0)
    planted = prep.plant_cohort(src.products, src.style_rules)
    assert planted.count() == src.products.count()


def test_weekly_spine_edges(spark):
    import datetime as dt

    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "product_id bigint")
    spine = prep.weekly_spine(ids, dt.date(2026, 2, 4), dt.date(2026, 2, 23)).collect()
    weeks = sorted({r.week_start for r in spine})
    assert weeks == [dt.date(2026, 2, 9), dt.date(2026, 2, 16), dt.date(2026, 2, 23)]
    assert len(spine) == 6
    empty = prep.weekly_spine(ids, dt.date(2026, 3, 3), dt.date(2026, 3, 8))
    assert empty.count() == 0 and empty.columns == ["product_id", "week_start"]
