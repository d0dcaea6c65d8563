"""Physical plans: no Python evaluation, and the shuffle counts the operators are built for."""

from __future__ import annotations

import os
import re

import pytest

from stylepulse.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    [n[: -len("_query")] for n in dir(queries) if n.endswith("_query") and not n.startswith(("streaming", "run_", "export", "compute", "build", "ingest", "register", "merge"))],
)
def test_no_python_in_plans(spark, small, name):
    plan = _plan(getattr(queries, f"{name}_query")(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_trend_table_shuffles_once_after_the_funnel(spark, small):
    shuffles = _shuffles(_plan(queries.brand_trend_index_query(spark, small)))
    # funnel: (cell, session) and cell; trend table: series key only
    assert len(shuffles) == 3, shuffles
    assert "session_id" not in shuffles[0] and "week_start" not in shuffles[0]


def test_funnel_has_no_expand(spark, small):
    plan = _plan(queries.style_weekly_query(spark, small))
    assert "Expand" not in plan
    assert len(_shuffles(plan)) == 2


def test_scans_read_only_needed_columns(spark, small):
    plan = queries.brand_weekly_funnel_query(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "user_id" not in plan and "ts#" not in plan


def test_gap_filling_reads_the_click_log_once(spark, small):
    plan = _plan(queries.gap_filled_trend_index_query(spark, small))
    assert len(re.findall(r"FileScan parquet \[[^\]]*session_id", plan)) == 1
