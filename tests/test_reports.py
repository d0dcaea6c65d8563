"""Top-k lists, snapshot text and the lead-time histogram against brute force in Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from test_trend_fixtures import ramp_values, rise_and_fall, series

from stylepulse.config import STYLE_KEY
from stylepulse.operators import reports
from stylepulse.operators.backtest import trend_table


def _table(spark):
    parts = [
        series(spark, ramp_values() + [0.03, 0.031, 0.029, 0.02], brand="Ramp"),
        series(spark, rise_and_fall(), brand="Fall"),
        series(spark, ramp_values() + [0.03, 0.031, 0.029, 0.02], brand="Low", sessions=100),
        series(spark, [v * 1.5 for v in rise_and_fall()], brand="Fall2"),
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return trend_table(df, STYLE_KEY)


def _brute(rows, flag, descending, k=12):
    latest = max(r.week_start for r in rows)
    pick = [r for r in rows if r.week_start == latest and getattr(r, flag)]
    key = [*STYLE_KEY, "metric"]
    pick.sort(key=lambda r: tuple(getattr(r, c) for c in key))
    pick.sort(key=lambda r: r.trend_index, reverse=descending)
    return [(i + 1, r.brand, r.metric, r.trend_index) for i, r in enumerate(pick[:k])]


def test_top_lists_match_brute_force(spark):
    table = _table(spark).cache()
    rows = table.collect()
    for fn, flag, desc in ((reports.top_emerging, "is_emerging", True), (reports.top_fatiguing, "is_fatiguing", False)):
        got = [(r.rank, r.brand, r.metric, r.trend_index) for r in fn(table).orderBy("rank").collect()]
        assert got == _brute(rows, flag, desc)
    assert any(r.is_fatiguing for r in rows)


def test_top_list_is_empty_when_latest_week_has_no_flag(spark):
    table = _table(spark)
    later = table.limit(1).withColumn("week_start", F.lit(dt.date(2030, 1, 7))).withColumn("is_emerging", F.lit(False))
    assert reports.top_emerging(table.unionByName(later)).count() == 0


def test_as_of_picks_an_earlier_week(spark):
    table = _table(spark)
    rows = [r for r in table.collect() if r.week_start <= dt.date(2025, 6, 2)]
    got = [(r.rank, r.brand, r.metric, r.trend_index) for r in reports.top_emerging(table, as_of="2025-06-02").orderBy("rank").collect()]
    assert got == _brute(rows, "is_emerging", True)


def test_snapshot_text_and_histogram(spark):
    table = _table(spark)
    report = reports.snapshot_report(table).collect()
    for r in report:
        assert r.trend_index.count(".") == 1 and len(r.trend_index.split(".")[1]) == 2
        assert "." not in r.traffic_sessions
        assert r.lead_time_weeks == "" or int(r.lead_time_weeks) == int(r.lead_time_weeks)
    leads = {(r.brand, r.lead_time_weeks) for r in table.collect() if r.lead_time_weeks is not None}
    hist = {r.lead_time_bin: r.series_count for r in reports.lead_time_histogram(table).collect()}
    want: dict[int, int] = {}
    for _, lead in leads:
        want[lead] = want.get(lead, 0) + 1
    assert hist == want
