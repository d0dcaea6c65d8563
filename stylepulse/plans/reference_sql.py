"""DuckDB SQL stating what each query returns, over the input tables registered as views.

The views carry the input names (``products``, ``web_events``, ``shop_orders``,
``order_items``, ``inventory_receipts``, ``style_rules``, ``return_base_rates``).
Each statement is written independently of the Spark plan: funnels use plain
``COUNT(DISTINCT ...)``, lead times use per-series joins, so comparing the two
checks the Spark operators rather than restating them.  Queries whose result
SQL cannot state (the approximate funnel) have no entry.
"""

from __future__ import annotations

STYLE = ("brand", "region", "gender", "category", "silhouette", "color")
BRAND_CELL = ("week_start", "region", "brand", "category", "gender")
STYLE_CELL = ("week_start", "region", "brand", "gender", "category", "silhouette", "color")


def _div(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE CAST(({n}) AS DOUBLE) / ({d}) END)"


def _msum(x: str) -> str:
    """Exact money sum, as the library computes it."""
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def _cols(cols, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in cols)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


STG_PRODUCTS = (
    "stg_products AS (SELECT product_id, brand, category, gender, collection, silhouette, color, list_price FROM products)"
)
STG_RECEIPTS = "stg_receipts AS (SELECT product_id, week_start, units_received FROM inventory_receipts)"
STG_EVENTS = (
    "stg_web_events AS (SELECT ts, date AS event_date, user_id, session_id, region, event_type, product_id, "
    "CAST(date_trunc('week', date) AS DATE) AS week_start FROM web_events)"
)
STG_HEADERS = (
    "stg_headers AS (SELECT order_id, order_ts, user_id, region, discount_pct, "
    "CAST(date_trunc('week', CAST(order_ts AS DATE)) AS DATE) AS week_start FROM shop_orders)"
)
STG_ITEMS = "stg_items AS (SELECT order_id, product_id, quantity, unit_price, markdown_pct, is_returned FROM order_items)"
ORDER_LINES = (
    "order_lines AS (SELECT h.order_id, h.order_ts, h.user_id, h.region, h.discount_pct, h.week_start, "
    "i.product_id, i.quantity, i.unit_price, i.markdown_pct, i.is_returned, "
    "CAST(i.quantity AS DOUBLE) * i.unit_price AS gross_revenue "
    "FROM stg_headers h JOIN stg_items i ON h.order_id = i.order_id)"
)
EVENTS_WITH_PRODUCTS = (
    "ewp AS (SELECT e.ts, e.event_date, e.user_id, e.session_id, e.region, e.event_type, e.product_id, e.week_start, "
    "p.brand, p.category, p.gender, p.collection, p.silhouette, p.color, p.list_price "
    "FROM stg_web_events e JOIN stg_products p ON e.product_id = p.product_id)"
)
EVENT_BASE = (STG_PRODUCTS, STG_EVENTS, EVENTS_WITH_PRODUCTS)
SALES_BASE = (STG_PRODUCTS, STG_RECEIPTS, STG_HEADERS, STG_ITEMS, ORDER_LINES)


def funnel_cte(name: str, keys) -> str:
    k = _cols(keys)
    return (
        f"{name} AS (SELECT {k}, traffic_sessions, atc_sessions, purchase_sessions, "
        f"{_div('atc_sessions', 'traffic_sessions')} AS atc_rate, "
        f"{_div('purchase_sessions', 'traffic_sessions')} AS conversion_rate FROM ("
        f"SELECT {k}, "
        "COUNT(DISTINCT CASE WHEN event_type = 'page_view' THEN session_id END) AS traffic_sessions, "
        "COUNT(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN session_id END) AS atc_sessions, "
        "COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN session_id END) AS purchase_sessions "
        f"FROM ewp GROUP BY {k}))"
    )


COLLECTION_SALES = (
    "collection_sales AS (SELECT l.week_start, l.region, p.brand, p.category, p.gender, p.collection, "
    f"CAST(SUM(l.quantity) AS BIGINT) AS units_sold, {_msum('l.gross_revenue')} AS revenue_gross, "
    f"{_msum('CASE WHEN l.markdown_pct > 0.05 THEN l.gross_revenue ELSE 0.0 END')} AS revenue_discounted, "
    "CAST(SUM(l.is_returned) AS BIGINT) AS units_returned, AVG(l.markdown_pct) AS avg_markdown_pct "
    "FROM order_lines l JOIN stg_products p ON l.product_id = p.product_id "
    "GROUP BY l.week_start, l.region, p.brand, p.category, p.gender, p.collection)"
)
COLLECTION_RECEIPTS = (
    "collection_receipts AS (SELECT r.week_start, p.brand, p.category, p.gender, p.collection, "
    "CAST(SUM(r.units_received) AS BIGINT) AS units_received "
    "FROM stg_receipts r JOIN stg_products p ON r.product_id = p.product_id "
    "GROUP BY r.week_start, p.brand, p.category, p.gender, p.collection)"
)
COLLECTION_HEALTH = (
    "collection_health AS (SELECT s.week_start, s.region, s.brand, s.category, s.gender, s.collection, "
    "s.units_sold, s.revenue_gross, s.revenue_discounted, s.units_returned, s.avg_markdown_pct, r.units_received, "
    f"{_div('s.units_sold', 'r.units_received')} AS sell_through, "
    f"{_div('s.revenue_discounted', 's.revenue_gross')} AS discount_dependency, "
    f"{_div('s.units_returned', 's.units_sold')} AS return_rate "
    "FROM collection_sales s LEFT JOIN collection_receipts r ON s.week_start = r.week_start AND s.brand = r.brand "
    "AND s.category = r.category AND s.gender = r.gender AND s.collection = r.collection)"
)
BRAND_SALES_ROLLUP = (
    "brand_sales_rollup AS (SELECT week_start, region, brand, category, gender, "
    f"CAST(SUM(units_sold) AS BIGINT) AS units_sold, {_msum('revenue_gross')} AS revenue_gross, "
    f"{_msum('revenue_discounted')} AS revenue_discounted, CAST(SUM(units_returned) AS BIGINT) AS units_returned, "
    "AVG(avg_markdown_pct) AS avg_markdown_pct, AVG(discount_dependency) AS discount_dependency, "
    "AVG(return_rate) AS return_rate FROM collection_health GROUP BY week_start, region, brand, category, gender)"
)
BRAND_WEEKLY_PERFORMANCE = (
    "brand_weekly_performance AS (SELECT f.week_start, f.region, f.brand, f.category, f.gender, "
    "f.traffic_sessions, f.atc_sessions, f.purchase_sessions, f.atc_rate, f.conversion_rate, "
    "s.units_sold, s.revenue_gross, "
    f"{_div('s.revenue_gross', 'f.purchase_sessions')} AS revenue_per_purchase_session, "
    "s.discount_dependency, s.return_rate, s.avg_markdown_pct "
    "FROM brand_weekly_funnel f LEFT JOIN brand_sales_rollup s ON f.week_start = s.week_start "
    "AND f.region = s.region AND f.brand = s.brand AND f.category = s.category AND f.gender = s.gender)"
)
HEALTH_CTES = (*SALES_BASE, COLLECTION_SALES, COLLECTION_RECEIPTS, COLLECTION_HEALTH)
PERF_CTES = (
    *SALES_BASE,
    STG_EVENTS,
    EVENTS_WITH_PRODUCTS,
    funnel_cte("brand_weekly_funnel", BRAND_CELL),
    COLLECTION_SALES,
    COLLECTION_RECEIPTS,
    COLLECTION_HEALTH,
    BRAND_SALES_ROLLUP,
    BRAND_WEEKLY_PERFORMANCE,
)


def _win(keys, order: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {_cols(keys)} ORDER BY {order} {frame})"


def trend_ctes(source: str, keys, metrics=("conversion_rate", "atc_rate"), name: str = "idx") -> tuple[str, ...]:
    """Scored rows (i >= 6) of each metric of ``source``, stacked, with renumbered position ``p``."""
    notnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    long = " UNION ALL ".join(
        f"SELECT {_cols(keys)}, week_start, '{m}' AS metric, CAST({m} AS DOUBLE) AS y, "
        f"CAST(traffic_sessions AS DOUBLE) AS v FROM {source} WHERE {notnull}"
        for m in metrics
    )
    pk = (*keys, "metric")
    base = "ROWS BETWEEN 15 PRECEDING AND 5 PRECEDING"
    w = (
        f"{name}_w AS (SELECT {_cols(keys)}, week_start, metric, v, y, "
        f"ROW_NUMBER() {_win(pk, 'week_start')} - 1 AS i, "
        f"AVG(y) {_win(pk, 'week_start', base)} AS baseline_mean, "
        f"COUNT(*) {_win(pk, 'week_start', base)} AS bn, "
        f"STDDEV_SAMP(y) {_win(pk, 'week_start', base)} AS bs, "
        f"STDDEV_POP(y) {_win(pk, 'week_start', base)} AS bp, "
        f"AVG(y) {_win(pk, 'week_start', 'ROWS BETWEEN 2 PRECEDING AND CURRENT ROW')} AS recent_mean, "
        f"LAG(y, 1) {_win(pk, 'week_start')} AS y1, LAG(y, 2) {_win(pk, 'week_start')} AS y2, "
        f"LAG(y, 3) {_win(pk, 'week_start')} AS y3 FROM ({long}) s)"
    )
    z = (
        f"{name}_z AS (SELECT *, CASE WHEN bn >= 3 THEN bs ELSE bp END AS baseline_std, "
        "((((y * 1.5) + (y1 * 0.5)) + (y2 * -0.5)) + (y3 * -1.5)) / 5.0 AS slope "
        f"FROM {name}_w WHERE i >= 6)"
    )
    s = (
        f"{name}_s AS (SELECT *, CASE WHEN baseline_std <= 1e-9 THEN 0.0 ELSE (recent_mean - baseline_mean) / baseline_std END AS momentum_z, "
        f"CASE WHEN baseline_std <= 1e-9 THEN 0.0 ELSE slope / baseline_std END AS accel_z FROM {name}_z)"
    )
    out = (
        f"{name} AS (SELECT {_cols(keys)}, week_start, metric, baseline_mean, baseline_std, recent_mean, momentum_z, "
        "accel_z, 0.65 * momentum_z + 0.35 * accel_z AS trend_index, v AS traffic_sessions, "
        "COALESCE(0.65 * momentum_z + 0.35 * accel_z >= 1.5 AND v >= 250.0, FALSE) AS is_emerging, i - 6 AS p "
        f"FROM {name}_s)"
    )
    return (w, z, s, out)


SCORE_COLS = (
    "week_start, metric, baseline_mean, baseline_std, recent_mean, momentum_z, accel_z, trend_index, "
    "traffic_sessions, is_emerging"
)


def fatigue_cte(keys, src: str = "idx", name: str = "fat") -> str:
    pk = (*keys, "metric")
    peak = f"MAX(trend_index) {_win(pk, 'week_start', 'ROWS BETWEEN 11 PRECEDING AND CURRENT ROW')}"
    return (
        f"{name} AS (SELECT *, COALESCE(trend_index <= -1.0 AND {peak} >= 1.5, FALSE) AS is_fatiguing FROM {src})"
    )


def backtest_ctes(keys, src: str = "idx") -> tuple[str, ...]:
    k = _cols(keys)
    on = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    return (
        f"bt_conv AS (SELECT {k}, p, recent_mean, baseline_mean, trend_index FROM {src} WHERE metric = 'conversion_rate')",
        f"bt_thr AS (SELECT {k}, MEDIAN(baseline_mean) + 0.005 AS baseline_threshold FROM bt_conv GROUP BY {k})",
        f"bt_ma AS (SELECT {k}, p, AVG(recent_mean) {_win(keys, 'p', 'ROWS BETWEEN 7 PRECEDING AND CURRENT ROW')} AS ma, "
        f"COUNT(recent_mean) {_win(keys, 'p', 'ROWS BETWEEN 7 PRECEDING AND CURRENT ROW')} AS n8 FROM bt_conv)",
        f"bt_naive AS (SELECT {_cols(keys, 'a.')}, CAST(MIN(CASE WHEN a.n8 = 8 AND a.ma >= b.baseline_threshold THEN a.p END) AS BIGINT) "
        f"AS naive_trigger FROM bt_ma a JOIN bt_thr b ON {on} GROUP BY {_cols(keys, 'a.')})",
        f"bt_index AS (SELECT {k}, CAST(MIN(CASE WHEN trend_index >= 1.5 THEN p END) AS BIGINT) AS index_trigger "
        f"FROM bt_conv GROUP BY {k})",
        f"bt_lead AS (SELECT {_cols(keys, 'a.')}, a.naive_trigger - b.index_trigger AS lead_time_weeks "
        f"FROM bt_naive a JOIN bt_index b ON {on} "
        "WHERE a.naive_trigger IS NOT NULL AND b.index_trigger IS NOT NULL)",
    )


def trend_table_ctes(source_ctes, source: str, keys) -> tuple[str, ...]:
    on = " AND ".join(f"f.{c} = l.{c}" for c in keys)
    cols = ", ".join(f"f.{c}" for c in keys)
    table = (
        f"trend_table AS (SELECT {cols}, f.week_start, f.metric, f.baseline_mean, f.baseline_std, f.recent_mean, "
        "f.momentum_z, f.accel_z, f.trend_index, f.traffic_sessions, f.is_emerging, f.is_fatiguing, "
        f"CAST(l.lead_time_weeks AS BIGINT) AS lead_time_weeks FROM fat f LEFT JOIN bt_lead l ON {on})"
    )
    return (*source_ctes, *trend_ctes(source, keys), fatigue_cte(keys), *backtest_ctes(keys), table)


STYLE_WEEKLY_CTES = (*EVENT_BASE, funnel_cte("style_weekly", STYLE_CELL))
STYLE_TREND_CTES = trend_table_ctes(STYLE_WEEKLY_CTES, "style_weekly", STYLE)
BRAND_WEEK_CTES = (*EVENT_BASE, funnel_cte("brand_week", ("week_start", "brand")))

LATEST = "latest AS (SELECT * FROM trend_table WHERE week_start = (SELECT MAX(week_start) FROM trend_table))"
STYLE_ORDER = "brand, region, gender, category, silhouette, color, metric"
TOP_COLS = "brand, region, gender, category, silhouette, color, rank, metric, week_start, trend_index, traffic_sessions, lead_time_weeks"
TOP_EMERGING = (
    "top_emerging AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY trend_index DESC, "
    f"{STYLE_ORDER}) AS BIGINT) AS rank FROM latest WHERE is_emerging QUALIFY rank <= 12)"
)
TOP_FATIGUING = (
    "top_fatiguing AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY trend_index ASC, "
    f"{STYLE_ORDER}) AS BIGINT) AS rank FROM latest WHERE is_fatiguing QUALIFY rank <= 12)"
)


def _report(src: str, label: str) -> str:
    return (
        f"SELECT '{label}' AS list, rank, brand, region, gender, category, silhouette, color, metric, "
        "printf('%.2f', ROUND(trend_index, 2)) AS trend_index, printf('%.0f', traffic_sessions) AS traffic_sessions, "
        f"COALESCE(CAST(lead_time_weeks AS VARCHAR), '') AS lead_time_weeks FROM {src}"
    )


def _u(salt: str, key: str) -> str:
    """Seeded uniform draw of a key: first 8 hex digits of md5('7|salt|key') over 2^32."""
    return f"(CAST(('0x' || substr(md5('7|{salt}|' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0)"


CALENDAR_T = "CAST(date_diff('day', DATE '2026-02-02', date) AS BIGINT)"
PROMOTION = "(1.0 + " + " + ".join(f"0.40 * exp(-0.5 * pow((t - {c}.0) / 6.0, 2))" for c in (35, 80, 120, 165)) + ")"
RAMP = "(1.0 + least(0.8, 0.9 * greatest(0.0, t - 97.0) / 30.0))"

TAG_STYLES = (
    "tag AS (SELECT p.product_id, (r.brand IS NOT NULL) AS is_flagged, "
    "CASE WHEN r.brand IS NOT NULL THEN CAST(1.4 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END AS weight FROM products p LEFT JOIN "
    "(SELECT DISTINCT brand, category, gender, silhouette, color FROM style_rules) r ON p.brand = r.brand "
    "AND p.category = r.category AND p.gender = r.gender AND p.silhouette = r.silhouette AND p.color = r.color)"
)
TAGGED = "tagged AS (SELECT product_id, is_flagged, weight, weight / (SELECT SUM(weight) FROM tag) AS norm_weight FROM tag)"


def _mart_counts(pairs) -> str:
    return " UNION ALL ".join(f"SELECT '{label}' AS {col}, CAST(COUNT(*) AS BIGINT) AS row_count FROM {src}" for col, label, src in pairs)


def _counts(col: str, names_srcs) -> str:
    return _mart_counts([(col, n, s) for n, s in names_srcs])


TREND_SELECT = (
    "SELECT brand, region, gender, category, silhouette, color, week_start, metric, baseline_mean, baseline_std, "
    "recent_mean, momentum_z, accel_z, trend_index, traffic_sessions, is_emerging, is_fatiguing, lead_time_weeks FROM trend_table"
)
ALL_MART_CTES = (
    *PERF_CTES,
    funnel_cte("style_weekly", STYLE_CELL),
    *trend_table_ctes((), "style_weekly", STYLE),
)

GAP_FILLED_CTES = (
    *STYLE_WEEKLY_CTES,
    f"bounds AS (SELECT {_cols(STYLE)}, MIN(week_start) AS lo, MAX(week_start) AS hi FROM style_weekly "
    f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in STYLE)} GROUP BY {_cols(STYLE)})",
    f"spine AS (SELECT {_cols(STYLE)}, CAST(g.w AS DATE) AS week_start FROM bounds, "
    "LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS w) g)",
    f"filled AS (SELECT {_cols(STYLE, 's.')}, s.week_start, COALESCE(w.traffic_sessions, 0) AS traffic_sessions, "
    f"w.conversion_rate, w.atc_rate FROM spine s LEFT JOIN style_weekly w "
    f"ON {' AND '.join(f's.{k} = w.{k}' for k in (*STYLE, 'week_start'))})",
)

QUERIES: dict[str, str] = {
    "stage_products": _with(STG_PRODUCTS) + "SELECT * FROM stg_products",
    "stage_inventory_receipts": _with(STG_RECEIPTS) + "SELECT * FROM stg_receipts",
    "stage_web_events": _with(STG_EVENTS) + "SELECT * FROM stg_web_events",
    "stage_order_headers": _with(STG_HEADERS) + "SELECT * FROM stg_headers",
    "stage_order_items": _with(STG_ITEMS) + "SELECT * FROM stg_items",
    "order_lines": _with(STG_HEADERS, STG_ITEMS, ORDER_LINES) + "SELECT * FROM order_lines",
    "events_with_products": _with(*EVENT_BASE) + "SELECT * FROM ewp",
    "brand_weekly_funnel": _with(*EVENT_BASE, funnel_cte("f", BRAND_CELL)) + "SELECT * FROM f",
    "streaming_brand_weekly_funnel": _with(*EVENT_BASE, funnel_cte("f", BRAND_CELL)) + "SELECT * FROM f",
    "style_weekly": _with(*STYLE_WEEKLY_CTES) + "SELECT * FROM style_weekly",
    "streaming_style_weekly": _with(*STYLE_WEEKLY_CTES) + "SELECT * FROM style_weekly",
    "category_region_weekly_funnel": _with(*EVENT_BASE, funnel_cte("f", ("week_start", "region", "category")))
    + "SELECT * FROM f",
    "collection_sales": _with(*SALES_BASE, COLLECTION_SALES) + "SELECT * FROM collection_sales",
    "streaming_collection_sales": _with(*SALES_BASE, COLLECTION_SALES) + "SELECT * FROM collection_sales",
    "collection_receipts": _with(*SALES_BASE, COLLECTION_RECEIPTS) + "SELECT * FROM collection_receipts",
    "collection_health": _with(*HEALTH_CTES) + "SELECT * FROM collection_health",
    "brand_sales_rollup": _with(*HEALTH_CTES, BRAND_SALES_ROLLUP) + "SELECT * FROM brand_sales_rollup",
    "brand_weekly_performance": _with(*PERF_CTES) + "SELECT * FROM brand_weekly_performance",
    "conversion_trend_index": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE, ("conversion_rate",)))
    + f"SELECT {_cols(STYLE)}, {SCORE_COLS} FROM idx",
    "atc_trend_index": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE, ("atc_rate",)))
    + f"SELECT {_cols(STYLE)}, {SCORE_COLS} FROM idx",
    "multi_metric_trend_index": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE))
    + f"SELECT {_cols(STYLE)}, {SCORE_COLS} FROM idx",
    "fatigue_flags": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE), fatigue_cte(STYLE))
    + f"SELECT {_cols(STYLE)}, {SCORE_COLS}, is_fatiguing FROM fat",
    "baseline_threshold": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE), *backtest_ctes(STYLE))
    + "SELECT * FROM bt_thr",
    "moving_average_trigger": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE), *backtest_ctes(STYLE))
    + "SELECT * FROM bt_naive",
    "index_trigger": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE), *backtest_ctes(STYLE))
    + "SELECT * FROM bt_index",
    "series_lead_time": _with(*STYLE_WEEKLY_CTES, *trend_ctes("style_weekly", STYLE), *backtest_ctes(STYLE))
    + "SELECT * FROM bt_lead",
    "brand_trend_index": _with(*STYLE_TREND_CTES) + TREND_SELECT,
    "compute_trend_signals": _with(*STYLE_TREND_CTES) + TREND_SELECT,
    "brand_conversion_momentum": _with(*BRAND_WEEK_CTES, *trend_ctes("brand_week", ("brand",), ("conversion_rate",)))
    + f"SELECT brand, {SCORE_COLS} FROM idx",
    "brand_signal_backtest": _with(*trend_table_ctes(BRAND_WEEK_CTES, "brand_week", ("brand",)))
    + "SELECT * FROM trend_table",
    "region_category_trend_index": _with(
        *trend_table_ctes(
            (*EVENT_BASE, funnel_cte("rc", ("week_start", "region", "category"))), "rc", ("region", "category")
        )
    )
    + "SELECT * FROM trend_table",
    "gap_filled_trend_index": _with(*GAP_FILLED_CTES, *trend_ctes("filled", STYLE, ("conversion_rate",)))
    + f"SELECT {_cols(STYLE)}, {SCORE_COLS} FROM idx",
    "gap_filled_trend_table": _with(*trend_table_ctes(GAP_FILLED_CTES, "filled", STYLE)) + TREND_SELECT,
    "watched_style_signals": _with(*STYLE_TREND_CTES)
    + "SELECT t.*, r.rule_id FROM trend_table t JOIN style_rules r ON t.brand = r.brand AND t.category = r.category "
    "AND t.gender = r.gender AND t.silhouette = r.silhouette AND t.color = r.color",
    "latest_snapshot": _with(*STYLE_TREND_CTES, LATEST) + "SELECT * FROM latest",
    "top_emerging": _with(*STYLE_TREND_CTES, LATEST, TOP_EMERGING) + f"SELECT {TOP_COLS} FROM top_emerging",
    "top_fatiguing": _with(*STYLE_TREND_CTES, LATEST, TOP_FATIGUING) + f"SELECT {TOP_COLS} FROM top_fatiguing",
    "snapshot_report": _with(*STYLE_TREND_CTES, LATEST, TOP_EMERGING, TOP_FATIGUING)
    + _report("top_emerging", "emerging")
    + " UNION ALL "
    + _report("top_fatiguing", "fatiguing"),
    "emerging_radar": _with(*STYLE_TREND_CTES)
    + f"SELECT {_cols(STYLE)}, week_start, metric, traffic_sessions, trend_index FROM trend_table WHERE is_emerging",
    "fatigue_radar": _with(*STYLE_TREND_CTES)
    + f"SELECT {_cols(STYLE)}, week_start, metric, traffic_sessions, trend_index FROM trend_table WHERE is_fatiguing",
    "lead_time_histogram": _with(*STYLE_TREND_CTES)
    + "SELECT CAST(floor(lead_time_weeks / 1) AS BIGINT) AS lead_time_bin, CAST(COUNT(*) AS BIGINT) AS series_count "
    f"FROM (SELECT DISTINCT {_cols(STYLE)}, lead_time_weeks FROM trend_table WHERE lead_time_weeks IS NOT NULL) "
    "GROUP BY 1",
    "brand_leaderboard": _with(*PERF_CTES)
    + "SELECT CAST(ROW_NUMBER() OVER (ORDER BY conversion_rate DESC NULLS LAST, brand ASC NULLS LAST) AS BIGINT) AS rank, "
    "brand, traffic_sessions, purchase_sessions, conversion_rate FROM (SELECT brand, "
    "CAST(SUM(traffic_sessions) AS BIGINT) AS traffic_sessions, CAST(SUM(purchase_sessions) AS BIGINT) AS purchase_sessions, "
    f"{_div('SUM(purchase_sessions)', 'SUM(traffic_sessions)')} AS conversion_rate FROM brand_weekly_performance GROUP BY brand)",
    "funnel_trend": _with(*PERF_CTES)
    + "SELECT week_start, CAST(SUM(traffic_sessions) AS BIGINT) AS traffic_sessions, CAST(SUM(atc_sessions) AS BIGINT) AS atc_sessions, "
    "CAST(SUM(purchase_sessions) AS BIGINT) AS purchase_sessions, "
    f"{_div('SUM(atc_sessions)', 'SUM(traffic_sessions)')} AS atc_rate, "
    f"{_div('SUM(purchase_sessions)', 'SUM(traffic_sessions)')} AS conversion_rate FROM brand_weekly_performance GROUP BY week_start",
    "promo_sensitivity": _with(*PERF_CTES)
    + f"SELECT c.brand, c.conversion_rate, d.discount_dependency FROM (SELECT brand, {_div('SUM(purchase_sessions)', 'SUM(traffic_sessions)')} "
    "AS conversion_rate FROM brand_weekly_performance GROUP BY brand) c LEFT JOIN (SELECT brand, "
    f"{_div(_msum('revenue_discounted'), _msum('revenue_gross'))} AS discount_dependency FROM collection_health GROUP BY brand) d "
    "ON c.brand = d.brand",
    "sell_through_heatmap": _with(*HEALTH_CTES)
    + "SELECT collection, week_start, CAST(SUM(sold) AS BIGINT) AS units_sold, CAST(SUM(received) AS BIGINT) AS units_received, "
    f"{_div('SUM(sold)', 'SUM(received)')} AS sell_through FROM (SELECT week_start, brand, category, gender, collection, "
    "SUM(units_sold) AS sold, MAX(units_received) AS received FROM collection_health WHERE units_received IS NOT NULL "
    "GROUP BY week_start, brand, category, gender, collection) GROUP BY collection, week_start",
    "markdown_dependency": _with(*HEALTH_CTES)
    + f"SELECT brand, collection, {_msum('revenue_discounted')} AS revenue_discounted, {_msum('revenue_gross')} AS revenue_gross, "
    f"{_div(_msum('revenue_discounted'), _msum('revenue_gross'))} AS discount_dependency FROM collection_health GROUP BY brand, collection",
    "returns_watchlist": _with(*HEALTH_CTES)
    + "SELECT CAST(ROW_NUMBER() OVER (ORDER BY return_rate DESC, brand ASC NULLS LAST, category ASC NULLS LAST, "
    "collection ASC NULLS LAST) AS BIGINT) AS rank, brand, category, collection, units_sold, units_returned, return_rate "
    "FROM (SELECT brand, category, collection, CAST(SUM(units_sold) AS BIGINT) AS units_sold, "
    f"CAST(SUM(units_returned) AS BIGINT) AS units_returned, {_div('SUM(units_returned)', 'SUM(units_sold)')} AS return_rate "
    "FROM collection_health GROUP BY brand, category, collection HAVING SUM(units_sold) >= 1) QUALIFY rank <= 25",
    "slice_mart": _with(*PERF_CTES)
    + "SELECT * FROM brand_weekly_performance WHERE region IN ('NA', 'EU') AND gender IN ('W', 'U') "
    "AND week_start BETWEEN DATE '2026-04-06' AND DATE '2026-06-29'",
    "weighted_atc_rate": _with(*PERF_CTES)
    + "SELECT region, brand, CAST(SUM(atc_sessions) AS BIGINT) AS atc_sessions, CAST(SUM(traffic_sessions) AS BIGINT) AS traffic_sessions, "
    f"{_div('SUM(atc_sessions)', 'SUM(traffic_sessions)')} AS weighted_atc_rate FROM brand_weekly_performance GROUP BY region, brand",
    "weighted_conversion_rate": _with(*PERF_CTES)
    + "SELECT region, brand, CAST(SUM(purchase_sessions) AS BIGINT) AS purchase_sessions, CAST(SUM(traffic_sessions) AS BIGINT) AS traffic_sessions, "
    f"{_div('SUM(purchase_sessions)', 'SUM(traffic_sessions)')} AS weighted_conversion_rate FROM brand_weekly_performance GROUP BY region, brand",
    "weighted_return_rate": _with(*HEALTH_CTES)
    + "SELECT region, category, CAST(SUM(units_returned) AS BIGINT) AS units_returned, CAST(SUM(units_sold) AS BIGINT) AS units_sold, "
    f"{_div('SUM(units_returned)', 'SUM(units_sold)')} AS weighted_return_rate FROM collection_health GROUP BY region, category",
    "weighted_discount_dependency": _with(*HEALTH_CTES)
    + f"SELECT region, category, {_msum('revenue_discounted')} AS revenue_discounted, {_msum('revenue_gross')} AS revenue_gross, "
    f"{_div(_msum('revenue_discounted'), _msum('revenue_gross'))} AS weighted_discount_dependency FROM collection_health GROUP BY region, category",
    "kpi_strip": _with(*PERF_CTES)
    + "SELECT p.traffic_sessions, p.atc_rate, p.conversion_rate, h.revenue, h.return_rate FROM "
    "(SELECT CAST(SUM(traffic_sessions) AS BIGINT) AS traffic_sessions, "
    f"{_div('SUM(atc_sessions)', 'SUM(traffic_sessions)')} AS atc_rate, "
    f"{_div('SUM(purchase_sessions)', 'SUM(traffic_sessions)')} AS conversion_rate FROM brand_weekly_performance) p, "
    f"(SELECT {_msum('revenue_gross')} AS revenue, {_div('SUM(units_returned)', 'SUM(units_sold)')} AS return_rate FROM collection_health) h",
    "weekly_spine": "SELECT p.product_id, CAST(w.week_start AS DATE) AS week_start FROM (SELECT DISTINCT product_id FROM products "
    "WHERE product_id IS NOT NULL) p, (SELECT unnest(generate_series(DATE '2026-02-02', DATE '2026-09-06', INTERVAL 7 DAY)) "
    "AS week_start) w",
    "calendar_factors": f"SELECT date, t, 1.0 + 0.15 * sin(2 * pi() * t / 7.0) + 0.10 * sin(2 * pi() * t / 365.0) AS seasonality, "
    f"{PROMOTION} AS promotion, {RAMP} AS ramp FROM (SELECT DISTINCT date, {CALENDAR_T} AS t FROM web_events WHERE date IS NOT NULL)",
    "tag_styles": _with(TAG_STYLES, TAGGED) + "SELECT * FROM tagged",
    "plant_cohort": "WITH r AS (SELECT ROW_NUMBER() OVER (ORDER BY rule_id) - 1 AS r, brand, category, gender, silhouette, color "
    f"FROM style_rules), p AS (SELECT *, {_u('cohort', 'product_id')} AS u FROM products) "
    "SELECT p.product_id, CASE WHEN r.r IS NULL THEN p.brand ELSE r.brand END AS brand, "
    "CASE WHEN r.r IS NULL THEN p.category ELSE r.category END AS category, "
    "CASE WHEN r.r IS NULL THEN p.gender ELSE r.gender END AS gender, p.collection, "
    "CASE WHEN r.r IS NULL THEN p.silhouette ELSE r.silhouette END AS silhouette, "
    "CASE WHEN r.r IS NULL THEN p.color ELSE r.color END AS color, p.list_price "
    "FROM p LEFT JOIN r ON r.r * 0.015 <= p.u AND p.u < (r.r + 1) * 0.015",
    "weighted_assign": _with(
        TAG_STYLES,
        TAGGED,
        "items AS (SELECT product_id, SUM(norm_weight) AS w FROM tagged GROUP BY product_id)",
        "cum AS (SELECT product_id, SUM(w) OVER (ORDER BY product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi, "
        "product_id = (SELECT MAX(product_id) FROM items) AS is_last FROM items)",
        "iv AS (SELECT product_id, COALESCE(LAG(hi) OVER (ORDER BY product_id), 0.0) AS lo, "
        "CASE WHEN is_last THEN 'infinity'::DOUBLE ELSE hi END AS hi FROM cum)",
        f"s AS (SELECT session_id, {_u('assign', 'session_id')} AS u FROM (SELECT DISTINCT session_id FROM web_events "
        "WHERE session_id IS NOT NULL))",
    )
    + "SELECT s.session_id, iv.product_id FROM s JOIN iv ON iv.lo <= s.u AND s.u < iv.hi",
    "sample_by_probability": "SELECT session_id, date, p_cart, "
    f"{_u('buy', 'session_id')} < p_buy AS is_buyer FROM (SELECT session_id, date, "
    "least(0.16, greatest(0.04, 0.075 + 0.030 * (ramp - 1.0))) AS p_cart, "
    "least(0.35, greatest(0.12, 0.18 + 0.10 * (promotion - 1.0))) AS p_buy FROM (SELECT session_id, date, "
    f"{PROMOTION} AS promotion, {RAMP} AS ramp FROM (SELECT DISTINCT session_id, date, {CALENDAR_T} AS t "
    "FROM web_events WHERE session_id IS NOT NULL AND date IS NOT NULL))) "
    f"WHERE {_u('cart', 'session_id')} < p_cart",
    "price_order_lines": "SELECT i.order_id, i.product_id, p.list_price, o.discount_pct, "
    "ROUND(p.list_price * (1.0 - o.discount_pct), 2) AS unit_price, ROUND(o.discount_pct, 3) AS markdown_pct "
    "FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.product_id",
    "return_propensity": "SELECT i.order_id, i.product_id, p.category, COALESCE(b.base_rate, 0.12) AS base_rate, "
    "CASE WHEN i.markdown_pct IS NULL THEN NULL ELSE least(0.6, greatest(0.0, COALESCE(b.base_rate, 0.12) + 0.25 * i.markdown_pct)) END "
    "AS return_probability FROM order_items i JOIN products p ON i.product_id = p.product_id "
    "LEFT JOIN return_base_rates b ON p.category = b.category",
    "merge_event_logs": "SELECT * FROM web_events WHERE event_type IN ('page_view', 'add_to_cart', 'purchase')",
    "ingest_raw_tables": _counts(
        "table_name",
        [(n, n) for n in ("products", "inventory_receipts", "web_events", "shop_orders", "order_items")],
    ),
    "register_staging_views": _with(*SALES_BASE, STG_EVENTS)
    + _counts(
        "view_name",
        [
            ("stg_products", "stg_products"),
            ("stg_inventory_receipts", "stg_receipts"),
            ("stg_web_events", "stg_web_events"),
            ("stg_orders", "order_lines"),
        ],
    ),
    "build_weekly_marts": _with(*ALL_MART_CTES)
    + _counts(
        "mart_name",
        [(m, m) for m in ("brand_weekly_funnel", "collection_health", "brand_weekly_performance", "style_weekly")],
    ),
    "export_dashboard_extracts": _with(*ALL_MART_CTES)
    + _counts(
        "extract_name",
        [
            ("brand_weekly_performance", "brand_weekly_performance"),
            ("collection_health", "collection_health"),
            ("style_weekly", "style_weekly"),
            ("brand_trend_index", "trend_table"),
        ],
    ),
    "run_end_to_end": _with(*ALL_MART_CTES)
    + " UNION ALL ".join(
        [f"SELECT 'raw' AS layer, '{n}' AS name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {n}" for n in (
            "products", "inventory_receipts", "web_events", "shop_orders", "order_items")]
        + [f"SELECT 'mart', '{n}', CAST(COUNT(*) AS BIGINT) FROM {n}" for n in (
            "brand_weekly_funnel", "collection_health", "brand_weekly_performance", "style_weekly")]
        + ["SELECT 'mart', 'brand_trend_index', CAST(COUNT(*) AS BIGINT) FROM trend_table"]
        + [f"SELECT 'export', '{n}', CAST(COUNT(*) AS BIGINT) FROM {s}" for n, s in (
            ("brand_weekly_performance", "brand_weekly_performance"), ("collection_health", "collection_health"),
            ("style_weekly", "style_weekly"), ("brand_trend_index", "trend_table"))]
    ),
}


def _stock_cover() -> str:
    cell = ("brand", "category", "gender", "collection")
    c = _cols(cell)
    spine_on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM v.{k}" for k in (*cell, "week_start"))
    last = ", ".join(f"{k} DESC NULLS LAST" for k in cell)
    run = f"OVER (PARTITION BY {c} ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    rate = f"AVG(CAST(units_sold AS DOUBLE)) OVER (PARTITION BY {c} ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"
    return _with(
        *SALES_BASE,
        f"listing AS (SELECT * FROM stg_products QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {last}) = 1)",
        "orders_once AS (SELECT order_id, MIN(week_start) AS week_start FROM stg_headers GROUP BY order_id)",
        "moves AS (SELECT i.product_id, o.week_start, i.quantity AS s, 0 AS r FROM stg_items i JOIN orders_once o ON i.order_id = o.order_id "
        "UNION ALL SELECT product_id, CAST(date_trunc('week', week_start) AS DATE), 0, units_received FROM stg_receipts)",
        f"valid AS (SELECT {c}, m.week_start, SUM(m.s) AS s, SUM(m.r) AS r FROM moves m JOIN listing p ON m.product_id = p.product_id "
        f"WHERE m.week_start IS NOT NULL GROUP BY {c}, m.week_start)",
        f"bounds AS (SELECT {c}, MIN(week_start) AS lo, MAX(week_start) AS hi FROM valid GROUP BY {c})",
        f"spine AS (SELECT {c}, CAST(g.w AS DATE) AS week_start FROM bounds, "
        "LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS w) g)",
        f"filled AS (SELECT {_cols(cell, 's.')}, s.week_start, CAST(COALESCE(v.s, 0) AS BIGINT) AS units_sold, "
        f"CAST(COALESCE(v.r, 0) AS BIGINT) AS units_received FROM spine s LEFT JOIN valid v ON {spine_on})",
        f"cover AS (SELECT {c}, week_start, units_sold, units_received, "
        f"CAST(SUM(units_received) {run} - SUM(units_sold) {run} AS BIGINT) AS on_hand, {rate} AS weekly_sales_rate FROM filled)",
    ) + f"SELECT *, {_div('on_hand', 'weekly_sales_rate')} AS weeks_of_cover FROM cover"


QUERIES["stock_cover_weekly"] = _stock_cover()

QUERIES["link_orders_to_sessions"] = """
WITH headers AS (SELECT DISTINCT order_id, order_ts, user_id FROM shop_orders),
revenue AS (SELECT order_id, SUM(quantity * unit_price) AS revenue_gross FROM order_items GROUP BY order_id),
clicks AS (
    SELECT o.order_id, w.session_id, w.ts AS purchase_ts
    FROM headers o JOIN web_events w ON w.user_id = o.user_id AND w.ts BETWEEN o.order_ts - INTERVAL 5 MINUTE AND o.order_ts
    WHERE w.event_type = 'purchase' AND w.session_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY w.ts DESC, w.session_id) = 1
)
SELECT order_id, user_id, session_id, purchase_ts, revenue_gross
FROM headers LEFT JOIN clicks USING (order_id) LEFT JOIN revenue USING (order_id)
"""

QUERIES["products_viewed_together"] = """
WITH views AS (
    SELECT DISTINCT session_id, product_id FROM web_events
    WHERE event_type = 'page_view' AND session_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
),
sessions AS (SELECT product_id, COUNT(*) AS n FROM views GROUP BY product_id),
shared AS (
    SELECT a.product_id AS a, b.product_id AS b, COUNT(*) AS shared_sessions
    FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
alike AS (
    SELECT a, b, shared_sessions, shared_sessions / (x.n + y.n - shared_sessions) AS similarity
    FROM shared JOIN sessions x ON x.product_id = a JOIN sessions y ON y.product_id = b
)
SELECT a AS product_id, ROW_NUMBER() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS "rank",
    b AS other_product_id, shared_sessions, similarity
FROM alike QUALIFY "rank" <= 10
"""
