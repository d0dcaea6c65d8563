"""The tables behind the dashboards, built from the stored marts and trend table alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stylepulse.operators import reports
from stylepulse.plans.jobs import TREND_TABLE
from stylepulse.sources import sinks
from stylepulse.sources.versions import TableChanges

_PERFORMANCE, _HEALTH = "brand_weekly_performance", "collection_health"

#: Dashboard -> panel -> how it is built, and the stored marts that it reads.
DASHBOARDS: dict[str, dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]]] = {
    "Brand Overview": {
        "kpi_strip": (reports.kpi_strip, (_PERFORMANCE, _HEALTH)),
        "brand_leaderboard": (reports.brand_leaderboard, (_PERFORMANCE,)),
        "funnel_trend": (reports.funnel_trend, (_PERFORMANCE,)),
        "promo_sensitivity": (reports.promo_sensitivity, (_PERFORMANCE, _HEALTH)),
    },
    "Collection Health": {
        "sell_through_heatmap": (reports.sell_through_heatmap, (_HEALTH,)),
        "markdown_dependency": (reports.markdown_dependency, (_HEALTH,)),
        "returns_watchlist": (reports.returns_watchlist, (_HEALTH,)),
    },
    "Trend Radar": {
        "emerging_radar": (reports.emerging_radar, (TREND_TABLE,)),
        "fatigue_radar": (reports.fatigue_radar, (TREND_TABLE,)),
        "lead_time_histogram": (reports.lead_time_histogram, (TREND_TABLE,)),
    },
}


def publish_dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write every panel's table, all current at once; returns ``dashboard``, ``panel`` and ``row_count``.

    Fails before writing if a mart or the trend table has not been stored.  No raw
    table is read.  A panel without rows is written too.
    """
    needed = sorted({mart for panels in DASHBOARDS.values() for _, marts in panels.values() for mart in marts})
    if missing := sinks.missing_tables(spark, root, "mart", tuple(needed)):
        raise FileNotFoundError(f"not stored under {root}: {', '.join(missing)}; build the marts and the trend table first")
    rows = []
    with TableChanges(spark, root) as changes:
        marts = {name: sinks.read_table(spark, root, "mart", name) for name in needed}
        for dashboard, panels in DASHBOARDS.items():
            for panel, (build, reads) in panels.items():
                stored = changes.replace(build(*[marts[name] for name in reads]), f"dashboard/{panel}")
                rows.append((dashboard, panel, stored.count()))
    return spark.createDataFrame(rows, "dashboard string, panel string, row_count bigint")
