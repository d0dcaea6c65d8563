"""Named queries over a folder of input tables.

Every function takes a session and the folder holding the input tables
(``products.parquet``, ``web_events.parquet``, ...) and returns a DataFrame.
They compose the operators with the job's default parameters; the jobs that
store tables write under the session's shared work folder (see
``stylepulse.session.job_root``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylepulse.config import STYLE_KEY, TREND_METRICS, TrendConfig
from stylepulse.operators import backtest, forecast, funnel, inventory, prep, reconcile, reports, returns, sales, sessions, sweep, trend
from stylepulse.plans import dashboards, jobs
from stylepulse.session import job_root
from stylepulse.sources import sinks
from stylepulse.sources import staging as stg
from stylepulse.sources.tables import Inputs
from stylepulse.streaming import funnels as sfunnels
from stylepulse.streaming import sales as ssales
from stylepulse.streaming.sources import read_stream

CONVERSION = "conversion_rate"
# Dashboard slice of the performance mart: regions, genders and an inclusive week range.
SLICE_REGIONS = ("NA", "EU")
SLICE_GENDERS = ("W", "U")
SLICE_START, SLICE_END = dt.date(2026, 4, 6), dt.date(2026, 6, 29)
# Date range of the product-week spine.
SPINE_START, SPINE_END = dt.date(2026, 2, 2), dt.date(2026, 9, 6)
# First week that units are forecast for, and the series; first day whose order lines get a return risk.
FORECAST_START, FORECAST_KEY = dt.date(2026, 8, 10), ("brand", "category")
RETURN_RISK_START = dt.date(2026, 7, 6)
# Grains of the brand-level and region-category trend tables.
BRAND_KEY = ("brand",)
REGION_CATEGORY_KEY = ("region", "category")


# --- staging -----------------------------------------------------------------


def stage_products_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue."""
    return stg.stage_products(Inputs(spark, folder).products)


def stage_inventory_receipts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed receipts, delivery dates as stored."""
    return stg.stage_receipts(Inputs(spark, folder).inventory_receipts)


def stage_web_events_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed click log with its event week."""
    return stg.stage_web_events(Inputs(spark, folder).web_events)


def stage_order_headers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order headers with their order week."""
    return stg.stage_order_headers(Inputs(spark, folder).shop_orders)


def stage_order_items_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines."""
    return stg.stage_order_items(Inputs(spark, folder).order_items)


def order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to headers, with gross revenue."""
    i = Inputs(spark, folder)
    return sales.staged_order_lines(i.shop_orders, i.order_items)


def events_with_products_query(spark: SparkSession, folder: str) -> DataFrame:
    """Click log enriched with catalogue attributes."""
    i = Inputs(spark, folder)
    return stg.events_with_products(i.web_events, i.products)


# --- marts -------------------------------------------------------------------


def brand_weekly_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly session funnel by region, brand, category and gender."""
    i = Inputs(spark, folder)
    return funnel.brand_weekly_funnel(i.web_events, i.products)


def style_weekly_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly session funnel by full style key."""
    i = Inputs(spark, folder)
    return funnel.style_weekly(i.web_events, i.products)


def category_region_weekly_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly session funnel by region and category."""
    i = Inputs(spark, folder)
    return funnel.category_region_weekly_funnel(i.web_events, i.products)


def approx_style_weekly_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    """Style weekly funnel with DataSketches HLL session counts."""
    i = Inputs(spark, folder)
    return funnel.approx_style_weekly(i.web_events, i.products)


def collection_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales measures per collection cell."""
    i = Inputs(spark, folder)
    return sales.collection_sales(sales.staged_order_lines(i.shop_orders, i.order_items), stg.stage_products(i.products))


def collection_receipts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units received per collection cell (all regions)."""
    i = Inputs(spark, folder)
    return sales.collection_receipts(stg.stage_receipts(i.inventory_receipts), stg.stage_products(i.products))


def collection_health_query(spark: SparkSession, folder: str) -> DataFrame:
    """Collection sales with same-week receipts and three ratios."""
    i = Inputs(spark, folder)
    return sales.collection_health_from_raw(i.shop_orders, i.order_items, i.inventory_receipts, i.products)


def brand_sales_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Collection health collapsed to the brand cell."""
    return sales.brand_sales_rollup(collection_health_query(spark, folder))


def brand_weekly_performance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Brand funnel joined to its sales rollup."""
    return sales.brand_weekly_performance(brand_weekly_funnel_query(spark, folder), collection_health_query(spark, folder))


def _store_mart(spark: SparkSession, folder: str, name: str, mart: DataFrame) -> DataFrame:
    return sinks.replace_table(mart, job_root(spark, folder), "mart", name, sort_by=jobs.BY_WEEK)


def store_brand_weekly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the brand funnel mart, replacing an earlier one, and return the stored rows."""
    return _store_mart(spark, folder, "brand_weekly_funnel", brand_weekly_funnel_query(spark, folder))


def store_style_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Write the style funnel mart, replacing an earlier one, and return the stored rows."""
    return _store_mart(spark, folder, "style_weekly", style_weekly_query(spark, folder))


def store_collection_health(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collection health mart, replacing an earlier one, and return the stored rows."""
    return _store_mart(spark, folder, "collection_health", collection_health_query(spark, folder))


def store_brand_weekly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the performance mart from the stored funnel and health marts, which are brought up to date first."""
    performance = sales.brand_weekly_performance(store_brand_weekly_funnel(spark, folder), store_collection_health(spark, folder))
    return _store_mart(spark, folder, "brand_weekly_performance", performance)


def store_brand_trend_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full style trend table, replacing an earlier one, and return the stored rows."""
    return _store_mart(spark, folder, jobs.TREND_TABLE, brand_trend_index_query(spark, folder))


# --- trend signals -----------------------------------------------------------


def conversion_trend_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion trend index of every style series."""
    return trend.trend_index(style_weekly_query(spark, folder), CONVERSION, STYLE_KEY)


def atc_trend_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """Add-to-cart trend index of every style series."""
    return trend.trend_index(style_weekly_query(spark, folder), "atc_rate", STYLE_KEY)


def multi_metric_trend_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """Both metric scores of every style series, stacked."""
    return trend.multi_metric_index(style_weekly_query(spark, folder), TREND_METRICS, STYLE_KEY)


def fatigue_flags_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked style scores with the fatigue flag."""
    idx = trend.multi_metric_index(style_weekly_query(spark, folder), TREND_METRICS, STYLE_KEY)
    return trend.flag_fatigue(idx, STYLE_KEY)


def brand_trend_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """The full style trend table: scores, both flags and conversion lead time."""
    return backtest.trend_table(style_weekly_query(spark, folder), STYLE_KEY)


def _style_index(spark: SparkSession, folder: str) -> DataFrame:
    return trend.multi_metric_index(style_weekly_query(spark, folder), TREND_METRICS, STYLE_KEY)


def baseline_threshold_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per style: median conversion baseline plus the margin."""
    return backtest.baseline_threshold(_style_index(spark, folder), STYLE_KEY)


def moving_average_trigger_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per style: first position where the 8-row moving average reaches the threshold."""
    return backtest.moving_average_trigger(_style_index(spark, folder), STYLE_KEY)


def index_trigger_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per style: first position where the conversion index reaches 1.5."""
    return backtest.index_trigger(_style_index(spark, folder), STYLE_KEY)


def series_lead_time_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per style: naive trigger minus index trigger."""
    return backtest.lead_time(_style_index(spark, folder), STYLE_KEY)


def brand_conversion_momentum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion trend index of each brand's weekly funnel (all regions and categories)."""
    i = Inputs(spark, folder)
    return trend.trend_index(funnel.brand_week_funnel(i.web_events, i.products), CONVERSION, BRAND_KEY)


def brand_signal_backtest_query(spark: SparkSession, folder: str) -> DataFrame:
    """The full trend table at brand grain."""
    i = Inputs(spark, folder)
    return backtest.trend_table(funnel.brand_week_funnel(i.web_events, i.products), BRAND_KEY)


def region_category_trend_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """The full trend table at region and category grain."""
    return backtest.trend_table(category_region_weekly_funnel_query(spark, folder), REGION_CATEGORY_KEY)


def gap_filled_trend_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion index on style series whose missing weeks are filled (frames count calendar weeks)."""
    filled = trend.fill_weekly_gaps(style_weekly_query(spark, folder), STYLE_KEY, fill={"traffic_sessions": 0})
    return trend.trend_index(filled, CONVERSION, STYLE_KEY)


def gap_filled_trend_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """The full style trend table (both metrics, flags, lead time) on gap-filled weekly series."""
    filled = trend.fill_weekly_gaps(style_weekly_query(spark, folder), STYLE_KEY, fill={"traffic_sessions": 0})
    return backtest.trend_table(filled, STYLE_KEY)


def watched_style_signals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trend rows of styles on the watch list, once per matching rule."""
    rules = Inputs(spark, folder).style_rules.select("rule_id", *prep.RULE_ATTRIBUTES)
    table = brand_trend_index_query(spark, folder)
    return table.join(rules, list(prep.RULE_ATTRIBUTES)).select(*table.columns, "rule_id")


# --- reports and dashboards --------------------------------------------------


def latest_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trend rows of the table-wide latest week."""
    return reports.latest_snapshot(brand_trend_index_query(spark, folder))


def top_emerging_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top 12 emerging rows of the latest week."""
    return reports.top_emerging(brand_trend_index_query(spark, folder))


def top_fatiguing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top 12 fatiguing rows of the latest week."""
    return reports.top_fatiguing(brand_trend_index_query(spark, folder))


def snapshot_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Both top-12 lists as printable text, from the trend table, which is stored first and then read for each list."""
    return reports.snapshot_report(store_brand_trend_index(spark, folder))


def emerging_radar_query(spark: SparkSession, folder: str) -> DataFrame:
    """All emerging style weeks."""
    return reports.emerging_radar(brand_trend_index_query(spark, folder))


def fatigue_radar_query(spark: SparkSession, folder: str) -> DataFrame:
    """All fatiguing style weeks."""
    return reports.fatigue_radar(brand_trend_index_query(spark, folder))


def lead_time_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    """Styles per lead-time bin."""
    return reports.lead_time_histogram(brand_trend_index_query(spark, folder))


def brand_leaderboard_query(spark: SparkSession, folder: str) -> DataFrame:
    """Brands by pooled conversion rate."""
    return reports.brand_leaderboard(brand_weekly_performance_query(spark, folder))


def funnel_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly session totals and pooled rates."""
    return reports.funnel_trend(brand_weekly_performance_query(spark, folder))


def promo_sensitivity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: pooled conversion against pooled discount dependency."""
    return reports.promo_sensitivity(brand_weekly_performance_query(spark, folder), collection_health_query(spark, folder))


def sell_through_heatmap_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-through by collection and week."""
    return reports.sell_through_heatmap(collection_health_query(spark, folder))


def markdown_dependency_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled discount dependency by brand and collection."""
    return reports.markdown_dependency(collection_health_query(spark, folder))


def returns_watchlist_query(spark: SparkSession, folder: str) -> DataFrame:
    """25 groups with the highest pooled return rate."""
    return reports.returns_watchlist(collection_health_query(spark, folder))


def slice_mart_query(spark: SparkSession, folder: str) -> DataFrame:
    """Performance rows for chosen regions, genders and weeks; only raw rows of those weeks are read."""
    i = Inputs(spark, folder)
    after = SLICE_END + dt.timedelta(days=7)
    events = i.web_events.filter(F.col("date").between(SLICE_START, after - dt.timedelta(days=1)))
    in_weeks = [F.col("order_ts") >= F.lit(SLICE_START).cast("timestamp_ntz"), F.col("order_ts") < F.lit(after).cast("timestamp_ntz")]
    orders = i.shop_orders.filter(in_weeks[0] & in_weeks[1])
    receipts = i.inventory_receipts.filter(F.col("week_start").between(SLICE_START, SLICE_END))
    health = sales.collection_health_from_raw(orders, i.order_items, receipts, i.products)
    performance = sales.brand_weekly_performance(funnel.brand_weekly_funnel(events, i.products), health)
    return reports.slice_mart(performance, regions=SLICE_REGIONS, genders=SLICE_GENDERS, start=SLICE_START, end=SLICE_END)


def weighted_atc_rate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled cart rate per region and brand."""
    return reports.weighted_atc_rate(brand_weekly_performance_query(spark, folder))


def weighted_conversion_rate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled conversion rate per region and brand."""
    return reports.weighted_conversion_rate(brand_weekly_performance_query(spark, folder))


def weighted_return_rate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled return rate per region and category."""
    return reports.weighted_return_rate(collection_health_query(spark, folder))


def weighted_discount_dependency_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled discount dependency per region and category."""
    return reports.weighted_discount_dependency(collection_health_query(spark, folder))


def kpi_strip_query(spark: SparkSession, folder: str) -> DataFrame:
    """One-row headline figures."""
    return reports.kpi_strip(brand_weekly_performance_query(spark, folder), collection_health_query(spark, folder))


def stock_cover_weekly_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated units on hand and weeks of cover per collection cell and calendar week."""
    i = Inputs(spark, folder)
    weekly = inventory.weekly_units(
        stg.stage_order_headers(i.shop_orders),
        stg.stage_order_items(i.order_items),
        stg.stage_receipts(i.inventory_receipts),
        stg.stage_products(i.products),
    )
    return inventory.stock_cover(weekly)


def sweep_detector_settings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and lead times of the trend detector for 27 settings."""
    return sweep.sweep_detector(style_weekly_query(spark, folder), STYLE_KEY)


# --- outlooks ------------------------------------------------------------------


def forecast_weekly_units_query(spark: SparkSession, folder: str) -> DataFrame:
    """Units per brand and category four weeks ahead, beside what was then sold."""
    sold = collection_sales_query(spark, folder).dropna(subset=list(FORECAST_KEY))
    units = sold.groupBy(*FORECAST_KEY, "week_start").agg(F.sum("units_sold").alias("units_sold"))
    return forecast.compare_with_sales(forecast.forecast_units(units, FORECAST_KEY, FORECAST_START), units, FORECAST_KEY)


def score_return_risk_query(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each newer order line comes back, learnt from older ones."""
    i = Inputs(spark, folder)
    return returns.score_return_risk(returns.lines_with_features(i.shop_orders, i.order_items, i.products), RETURN_RISK_START)


# --- sessions ------------------------------------------------------------------


def link_orders_to_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    """The click session that each order came from, with the order's revenue."""
    i = Inputs(spark, folder)
    return sessions.link_orders_to_sessions(i.shop_orders, i.order_items, i.web_events)


def products_viewed_together_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most typically viewed in the same sessions as each product."""
    i = Inputs(spark, folder)
    return sessions.products_viewed_together(i.web_events, i.products)


# --- backtest input preparation -----------------------------------------------


def weekly_spine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue product for every Monday of the job's period."""
    return prep.weekly_spine(Inputs(spark, folder).products, SPINE_START, SPINE_END)


def calendar_factors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Demand factors of every event date."""
    return prep.calendar_factors(Inputs(spark, folder).web_events)


def tag_styles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Watched-style flags and normalised draw weights of the catalogue."""
    i = Inputs(spark, folder)
    return prep.tag_styles(i.products, i.style_rules)


def plant_cohort_query(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue with seeded, disjoint cohorts taking the watched styles' attributes."""
    i = Inputs(spark, folder)
    return prep.plant_cohort(i.products, i.style_rules)


def weighted_assign_query(spark: SparkSession, folder: str) -> DataFrame:
    """One weighted product draw per session."""
    i = Inputs(spark, folder)
    return prep.weighted_assign(i.web_events, "session_id", prep.tag_styles(i.products, i.style_rules))


def sample_by_probability_query(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded carting-session sample with nested buyers."""
    return prep.sample_by_probability(Inputs(spark, folder).web_events)


def price_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines priced from the catalogue and the order discount."""
    i = Inputs(spark, folder)
    return prep.price_order_lines(i.order_items, i.shop_orders, i.products)


def return_propensity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return probability of every order line."""
    i = Inputs(spark, folder)
    return prep.return_propensity(i.order_items, i.products, i.return_base_rates)


def merge_event_logs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type logs merged into one log, written sorted by time and read back."""
    events = Inputs(spark, folder).web_events
    merged = prep.merge_event_logs(prep.split_event_log(events))
    path = sinks.write_sorted(merged, f"{job_root(spark, folder)}/logs/merged_events", "ts")
    return spark.read.parquet(path)


# --- jobs that store tables ----------------------------------------------------


def ingest_raw_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five raw inputs into the raw layer."""
    return jobs.ingest_raw(spark, folder, job_root(spark, folder))


def register_staging_views_query(spark: SparkSession, folder: str) -> DataFrame:
    """Register the staging views and safe_divide; one row per view with its row count."""
    i = Inputs(spark, folder)
    raw = {n: i[n] for n in ("products", "inventory_receipts", "web_events", "shop_orders", "order_items")}
    views = stg.register_staging(spark, raw)
    rows = [(name, spark.table(name).count()) for name in views]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def build_weekly_marts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four weekly marts from the input tables."""
    return jobs.build_weekly_marts(spark, Inputs(spark, folder), job_root(spark, folder))


def compute_trend_signals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored style mart (building the marts first) and store the trend table."""
    root = job_root(spark, folder)
    jobs.build_weekly_marts(spark, Inputs(spark, folder), root)
    return jobs.compute_trend_signals(spark, root, TrendConfig())


def export_dashboard_extracts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build marts and trend table, then write the four extracts."""
    root = job_root(spark, folder)
    jobs.build_weekly_marts(spark, Inputs(spark, folder), root)
    jobs.compute_trend_signals(spark, root, TrendConfig())
    return jobs.export_dashboard_extracts(spark, root, f"{root}/extracts")


def run_end_to_end_query(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from raw inputs to extracts."""
    root = job_root(spark, folder)
    return jobs.run_end_to_end(spark, folder, root, f"{root}/extracts")


def reconcile_raw_to_marts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count every raw row by what becomes of it, and store those that the marts leave out."""
    i = Inputs(spark, folder)
    return jobs.reconcile_raw(spark, i, collection_health_query(spark, folder), job_root(spark, folder))


def publish_dashboard_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store the marts and the trend table, then write every dashboard panel from them."""
    root = job_root(spark, folder)
    jobs.build_weekly_marts(spark, Inputs(spark, folder), root)
    jobs.compute_trend_signals(spark, root, TrendConfig())
    return dashboards.publish_dashboard_tables(spark, root)


# --- streaming ---------------------------------------------------------------

STYLE_CELL_SCHEMA = (
    "week_start date, region string, brand string, gender string, category string, silhouette string, color string"
)
BRAND_CELL_SCHEMA = "week_start date, region string, brand string, category string, gender string"


def _new_stream_folder(spark: SparkSession, folder: str, name: str) -> str:
    """A folder for one run over the inputs as they are now; inputs may have been replaced since the last run."""
    return f"{job_root(spark, folder)}/streams/{name}-{uuid.uuid4().hex}"


def _run_funnel_stream(spark: SparkSession, folder: str, name: str, keys, key_schema: str) -> DataFrame:
    root = _new_stream_folder(spark, folder, name)
    events = read_stream(spark, folder, "web_events")
    q = sfunnels.start_funnel_stream(
        events, Inputs(spark, folder).products, keys, f"{root}/changes", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return sfunnels.current_funnel(spark, f"{root}/changes", keys, key_schema)


def streaming_style_weekly_query(spark: SparkSession, folder: str) -> DataFrame:
    """Style weekly funnel kept current from a stream of click events."""
    return _run_funnel_stream(spark, folder, "style_weekly", funnel.STYLE_FUNNEL_KEYS, STYLE_CELL_SCHEMA)


def streaming_brand_weekly_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    """Brand weekly funnel kept current from a stream of click events."""
    return _run_funnel_stream(spark, folder, "brand_weekly_funnel", funnel.BRAND_FUNNEL_KEYS, BRAND_CELL_SCHEMA)


def streaming_collection_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Collection sales kept current from streams of order headers and order lines."""
    root = _new_stream_folder(spark, folder, "collection_sales")
    q = ssales.start_sales_stream(
        read_stream(spark, folder, "shop_orders"),
        read_stream(spark, folder, "order_items"),
        Inputs(spark, folder).products,
        f"{root}/changes",
        f"{root}/checkpoint",
    )
    q.awaitTermination()
    return ssales.current_collection_sales(spark, f"{root}/changes")

