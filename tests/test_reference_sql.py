"""Every exact query equals its DuckDB reference SQL on the small and the odd tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duck_connection

from stylepulse.plans import queries, reference_sql

# Jobs that write tables or run streams are covered by their own tests.
SLOW = {
    "run_end_to_end",
    "export_dashboard_extracts",
    "compute_trend_signals",
    "streaming_style_weekly",
    "streaming_brand_weekly_funnel",
    "streaming_collection_sales",
}
NAMES = sorted(n for n in reference_sql.QUERIES if n not in SLOW)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(reference_sql.QUERIES[name]).fetchall()
    columns = [c[0] for c in con.description]
    df = getattr(queries, f"{name}_query")(spark, folder)
    assert df.columns == columns
    assert diff([tuple(r) for r in df.collect()], expected, digits=6) == ""
