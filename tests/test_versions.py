"""Stored tables: results that outlive a rewrite, writes that stop half-way, several tables at once, and single weeks."""

from __future__ import annotations

import pytest

from stylepulse.sources import sinks
from stylepulse.sources.versions import TableChanges, latest_version


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_held_result_survives_a_rewrite(spark, scratch):
    held = sinks.replace_table(spark.range(3).toDF("x"), scratch, "mart", "t")
    sinks.replace_table(spark.range(9).toDF("x"), scratch, "mart", "t")
    assert rows(held) == [(0,), (1,), (2,)]
    assert sinks.read_table(spark, scratch, "mart", "t").count() == 9


def test_a_table_can_be_rewritten_from_itself(spark, scratch):
    sinks.replace_table(spark.range(3).toDF("x"), scratch, "mart", "t")
    doubled = sinks.read_table(spark, scratch, "mart", "t").selectExpr("x * 2 AS x")
    assert rows(sinks.replace_table(doubled, scratch, "mart", "t")) == [(0,), (2,), (4,)]


def test_a_stopped_write_keeps_the_old_tables(spark, scratch):
    for name in ("a", "b"):
        sinks.replace_table(spark.range(2).toDF("x"), scratch, "mart", name)
    before = latest_version(spark, scratch)
    with pytest.raises(Exception, match="broken"), TableChanges(spark, scratch) as changes:
        changes.replace(spark.range(5).toDF("x"), "mart/a")
        changes.replace(spark.range(5).selectExpr("raise_error('broken') AS x"), "mart/b")
    assert latest_version(spark, scratch) == before
    assert sinks.read_table(spark, scratch, "mart", "a").count() == 2


def test_jobs_that_run_together(spark, scratch):
    first, second, weekly = (TableChanges(spark, scratch) for _ in range(3))
    first.replace(spark.range(1).toDF("x"), "mart/a")
    second.replace(spark.range(2).toDF("x"), "mart/b")
    weekly.put_weeks(spark.sql("SELECT DATE'2026-02-02' AS week_start"), "mart/c", "week_start")
    first.publish()
    second.publish()
    assert set(latest_version(spark, scratch)[1]) == {"mart/a", "mart/b"}
    with pytest.raises(RuntimeError, match="run this one again"):
        weekly.publish()


def test_weeks_are_replaced_one_by_one(spark, scratch):
    def weeks(*pairs):
        return spark.createDataFrame(pairs, "week_start string, n int").selectExpr("CAST(week_start AS DATE) AS week_start", "n")

    with TableChanges(spark, scratch) as changes:
        assert changes.put_weeks(weeks(("2026-02-02", 1), ("2026-02-09", 2), ("2026-02-16", 3)), "mart/t", "week_start") == ["2026-02-02", "2026-02-09", "2026-02-16"]
    kept = latest_version(spark, scratch)[1]["mart/t"]["parts"]["|2026-02-02"]
    with TableChanges(spark, scratch) as changes:
        changes.put_weeks(weeks(("2026-02-09", 20), ("2026-02-23", 4)), "mart/t", "week_start", instead_of=["2026-02-09", "2026-02-16", "2026-02-23"])
    assert [r["n"] for r in sinks.read_table(spark, scratch, "mart", "t").orderBy("week_start").collect()] == [1, 20, 4]
    assert latest_version(spark, scratch)[1]["mart/t"]["parts"]["|2026-02-02"] == kept


def test_missing_and_empty_tables(spark, scratch):
    with pytest.raises(FileNotFoundError, match="mart/t"):
        sinks.read_table(spark, scratch, "mart", "t")
    assert sinks.missing_tables(spark, scratch, "mart", ("t",)) == ["t"]
    assert sinks.replace_table(spark.range(0).toDF("x"), scratch, "mart", "t").columns == ["x"]
    with pytest.raises(ValueError, match="unknown layer"):
        sinks.replace_table(spark.range(1), scratch, "attic", "t")
