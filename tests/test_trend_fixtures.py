"""Trend index, fatigue and lead time on hand-built series with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stylepulse.config import STYLE_KEY, TrendConfig
from stylepulse.operators.backtest import trend_table
from stylepulse.operators.trend import fill_weekly_gaps, trend_index

SCHEMA = (
    "week_start date, brand string, region string, gender string, category string, silhouette string, "
    "color string, traffic_sessions bigint, atc_rate double, conversion_rate double"
)
START = dt.date(2025, 1, 6)


def series(spark, conv, sessions=500, step_weeks=1, brand="A", atc=None):
    atc = atc if atc is not None else conv
    rows = [
        (START + dt.timedelta(weeks=i * step_weeks), brand, "NA", "W", "Tops", "Slim", "Black", sessions, a, c)
        for i, (c, a) in enumerate(zip(conv, atc))
    ]
    return spark.createDataFrame(rows, SCHEMA)


def ramp_values():
    return [0.015 + 0.001 * max(0, i - 12) for i in range(24)]


def rise_and_fall():
    thousandths = [20, 22] * 8 + [26, 30, 34, 38, 38, 30, 20, 10, 5, 5, 5, 5]
    return [t / 1000 for t in thousandths]


def conv_rows(df):
    return df.filter(F.col("metric") == "conversion_rate").orderBy("week_start").collect()


def test_ramp_scores_flags_and_lead(spark):
    out = conv_rows(trend_table(series(spark, ramp_values()), STYLE_KEY))
    assert len(out) == 18
    expected = {18: 11.743867, 19: 6.298001, 20: 4.388667, 21: 3.429529, 22: 2.858883, 23: 2.485964}
    for pos, row in enumerate(out, start=6):
        assert row.trend_index == pytest.approx(expected.get(pos, 0.0), abs=1e-6)
        assert row.is_emerging == (pos >= 18)
        assert row.is_fatiguing is False
        assert row.lead_time_weeks == 4


def test_rise_and_fall(spark):
    out = conv_rows(trend_table(series(spark, rise_and_fall()), STYLE_KEY))
    assert len(out) == 22
    expected = {6: -0.356667, 7: 0.496521, 16: 1.449777, 17: 4.307552, 20: 10.631503, 22: 0.767622, 23: -1.189040, 27: -2.034855}
    by_pos = {pos: row for pos, row in enumerate(out, start=6)}
    for pos, value in expected.items():
        assert by_pos[pos].trend_index == pytest.approx(value, abs=1e-6)
    assert [p for p, r in by_pos.items() if r.is_emerging] == [17, 18, 19, 20, 21]
    assert [p for p, r in by_pos.items() if r.is_fatiguing] == [23, 24, 25, 26, 27]
    assert {r.lead_time_weeks for r in out} == {3}


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_value(spark, missing):
    values = ramp_values()
    values[19] = missing
    out = {pos: r for pos, r in enumerate(conv_rows(trend_table(series(spark, values), STYLE_KEY)), start=6)}
    for pos in (19, 20, 21, 22):
        assert out[pos].trend_index is None
        assert out[pos].is_emerging is False and out[pos].is_fatiguing is False
    assert out[18].trend_index == pytest.approx(11.743867, abs=1e-6)
    assert out[23].trend_index == pytest.approx(2.485964, abs=1e-6)
    assert out[18].lead_time_weeks == 4


def test_short_series_emit_nothing_or_one_row(spark):
    six = trend_table(series(spark, ramp_values()[:6]), STYLE_KEY)
    assert six.count() == 0
    assert "lead_time_weeks" in six.columns and "is_fatiguing" in six.columns
    assert conv_rows(trend_table(series(spark, ramp_values()[:7]), STYLE_KEY)).__len__() == 1


def test_frames_count_rows_not_weeks(spark):
    weekly = conv_rows(trend_table(series(spark, ramp_values()), STYLE_KEY))
    spaced = conv_rows(trend_table(series(spark, ramp_values(), step_weeks=2), STYLE_KEY))
    assert [r.trend_index for r in weekly] == pytest.approx([r.trend_index for r in spaced], abs=1e-12)
    assert {r.lead_time_weeks for r in spaced} == {4}


def test_low_traffic_gate(spark):
    out = conv_rows(trend_table(series(spark, rise_and_fall(), sessions=249), STYLE_KEY))
    assert not any(r.is_emerging for r in out)
    assert [r.is_fatiguing for r in out][17:] == [True] * 5
    assert {r.lead_time_weeks for r in out} == {3}


def test_null_key_and_constant_series(spark):
    assert trend_table(series(spark, ramp_values(), brand=None), STYLE_KEY).count() == 0
    flat = conv_rows(trend_table(series(spark, [0.02] * 20), STYLE_KEY))
    assert {r.trend_index for r in flat} == {0.0}
    assert {r.lead_time_weeks for r in flat} == {None}


def test_scores_ignore_order_partitioning_and_later_weeks(spark):
    base = series(spark, rise_and_fall())
    full = {(r.week_start, r.metric): r.trend_index for r in trend_table(base, STYLE_KEY).collect()}
    shuffled = base.repartition(5).orderBy(F.rand(3))
    again = {(r.week_start, r.metric): r.trend_index for r in trend_table(shuffled, STYLE_KEY).collect()}
    assert again == pytest.approx(full)
    shorter = series(spark, rise_and_fall()[:20])
    for r in trend_index(shorter, "conversion_rate", STYLE_KEY).collect():
        assert r.trend_index == pytest.approx(full[(r.week_start, "conversion_rate")], abs=1e-12)


def test_shift_and_scale_leave_scores_unchanged(spark):
    values = rise_and_fall()
    a = trend_index(series(spark, values), "conversion_rate", STYLE_KEY).orderBy("week_start").collect()
    b = trend_index(series(spark, [3 * v + 0.1 for v in values]), "conversion_rate", STYLE_KEY).orderBy("week_start").collect()
    assert [r.trend_index for r in a] == pytest.approx([r.trend_index for r in b], abs=1e-6)


def test_gap_filling_counts_calendar_weeks(spark):
    values = ramp_values()
    df = series(spark, values).filter(F.col("week_start") != START + dt.timedelta(weeks=10))
    filled = fill_weekly_gaps(df, STYLE_KEY, fill={"traffic_sessions": 0})
    assert filled.count() == 24
    gap = filled.filter(F.col("week_start") == START + dt.timedelta(weeks=10)).first()
    assert gap.traffic_sessions == 0 and gap.conversion_rate is None
    scored = trend_index(filled, "conversion_rate", STYLE_KEY, cfg=TrendConfig())
    assert scored.count() == 18
