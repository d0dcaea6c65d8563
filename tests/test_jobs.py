"""Jobs that store tables: ingest, marts, trend table, extracts, reruns and failures."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from stylepulse.plans import jobs, queries
from stylepulse.session import job_root
from stylepulse.sources import sinks
from stylepulse.sources.tables import Inputs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_end_to_end_twice_gives_same_tables(spark, small, scratch):
    first = {(r.layer, r.name): r.row_count for r in jobs.run_end_to_end(spark, small, scratch, f"{scratch}/out").collect()}
    second = {(r.layer, r.name): r.row_count for r in jobs.run_end_to_end(spark, small, scratch, f"{scratch}/out").collect()}
    assert first == second
    assert first[("raw", "web_events")] == Inputs(spark, small).web_events.count()
    assert first[("mart", "brand_trend_index")] == queries.brand_trend_index_query(spark, small).count()
    assert first[("export", "style_weekly")] == first[("mart", "style_weekly")]
    report = sinks.read_table(spark, scratch, "report", jobs.SNAPSHOT_REPORT)
    assert report.columns[:2] == ["list", "rank"]


def test_ingest_fails_before_writing_when_an_input_is_missing(spark, small, scratch):
    partial = os.path.join(scratch, "inputs")
    os.makedirs(partial)
    for name in ("products", "inventory_receipts", "web_events", "shop_orders"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), partial)
    with pytest.raises(FileNotFoundError, match="order_items"):
        jobs.ingest_raw(spark, partial, scratch)
    assert not os.path.exists(os.path.join(scratch, "raw"))


def test_trend_signals_fail_on_empty_style_mart(spark, small, scratch):
    jobs.build_weekly_marts(spark, Inputs(spark, small), scratch)
    empty = sinks.read_table(spark, scratch, "mart", "style_weekly").limit(0)
    sinks.replace_table(empty, scratch, "mart", "style_weekly")
    with pytest.raises(RuntimeError, match="empty"):
        jobs.compute_trend_signals(spark, scratch)
    assert not os.path.exists(os.path.join(scratch, "mart", jobs.TREND_TABLE))


def test_extract_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows with commas, quotes, padding, line breaks and NULLs.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', " padded ", 1.25, True), ("line\nbreak", "", None, None, False)],
        "brand string, region string, color string, score double, flag boolean",
    )
    path = sinks.write_extract(df, scratch, "awkward", single_file=True)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "brand,region,color,score,flag"
    assert '"a,b","say ""hi""", padded ,1.25,true' in text
    assert '"line\nbreak","",,,false' in text
    # Spark's reader maps the quoted empty text back to NULL; everything else reads back unchanged.
    back = sinks.read_extract(spark, path, df.schema)
    want = [tuple(None if v == "" else v for v in r) for r in df.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)


def test_staging_views_and_safe_divide(spark, small):
    out = {r.view_name: r.row_count for r in queries.register_staging_views_query(spark, small).collect()}
    assert set(out) == {"stg_products", "stg_inventory_receipts", "stg_web_events", "stg_orders"}
    assert spark.sql("SELECT safe_divide(1, 0) AS a, safe_divide(3, 2) AS b").first() == (None, 1.5)
    assert spark.sql("SELECT count(*) FROM stg_web_events WHERE week_start IS NULL").first()[0] == 0


def test_merged_log_is_written_in_time_order(spark, small):
    merged = queries.merge_event_logs_query(spark, small)
    ts = [r.ts for r in merged.select("ts").collect()]
    assert ts == sorted(ts)
    assert merged.filter(~F.col("event_type").isin("page_view", "add_to_cart", "purchase")).count() == 0


def test_stored_marts_equal_the_direct_queries(spark, data_dir, scratch):
    from compare import diff

    folder = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "sf0.001")
    jobs.build_weekly_marts(spark, Inputs(spark, folder), scratch)
    for name in jobs.MART_NAMES:
        stored = sinks.read_table(spark, scratch, "mart", name)
        direct = getattr(queries, f"{name}_query")(spark, folder)
        assert stored.columns == direct.columns
        assert diff([tuple(r) for r in stored.collect()], [tuple(r) for r in direct.collect()]) == ""


def test_csv_inputs_bind_by_name(spark, data_dir, scratch):
    from compare import diff

    from stylepulse.sources.tables import RAW_INPUTS

    folder = os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "sf0.001")
    parquet = Inputs(spark, folder)
    csv_dir = os.path.join(scratch, "csv_inputs")
    for name in RAW_INPUTS:
        df = parquet[name]
        sinks.write_extract(df.select(*reversed(df.columns)), csv_dir, f"{name}.csv")
    counts = {r.table_name: r.row_count for r in jobs.ingest_raw(spark, csv_dir, scratch, fmt="csv").collect()}
    for name in RAW_INPUTS:
        stored = sinks.read_table(spark, scratch, "raw", name)
        assert stored.columns == parquet[name].columns
        assert counts[name] == parquet[name].count()
        assert diff([tuple(r) for r in stored.collect()], [tuple(r) for r in parquet[name].collect()]) == ""


def test_week_slices_push_into_the_stored_scan(spark, small, scratch):
    from stylepulse.operators import reports

    jobs.build_weekly_marts(spark, Inputs(spark, small), scratch)
    perf = sinks.read_table(spark, scratch, "mart", "brand_weekly_performance")
    sliced = reports.slice_mart(perf, regions=["NA"], start="2026-04-06", end="2026-06-29")
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = sliced._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(week_start" in pushed and "LessThanOrEqual(week_start" in pushed
    assert "EqualTo(region,NA)" in pushed


def test_mart_queries_store_their_marts_and_do_not_double_them(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = job_root(spark, folder)
    for store in (queries.store_brand_weekly_performance, queries.store_brand_trend_index):
        first = store(spark, folder).count()
        assert store(spark, folder).count() == first > 0
    for name in ("brand_weekly_funnel", "collection_health", "brand_weekly_performance", "brand_trend_index"):
        assert sinks.stored_row_count(spark, root, "mart", name) > 0
