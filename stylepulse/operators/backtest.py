"""Backtest: how many rows earlier the trend index fires than a naive detector.

For one metric (conversion by default), the emitted rows of a series are
renumbered ``p = 0, 1, ...``.  The naive detector fires at the first ``p``
where the 8-row mean of ``recent_mean`` (all eight present and non-NULL)
reaches the series' threshold: the exact median of its ``baseline_mean``
over the whole series plus 0.005.  The index fires at the first ``p`` whose
score reaches 1.5, without the traffic gate.  Lead time is naive minus index
position and may be zero or negative.

Per-series values are window aggregates over ``partitionBy(keys)`` (exact
``median`` needs an unordered window), so the full trend table gets its lead
time without a join or a second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.config import TREND_METRICS, TrendConfig
from stylepulse.operators.trend import flag_fatigue, multi_metric_index, series_window

LEAD_METRIC = "conversion_rate"


def select_metric(index: DataFrame, metric: str) -> DataFrame:
    """Rows of one metric of a stacked trend table."""
    return index.filter(F.col("metric") == metric)


def _whole_series(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def moving_average_hit(
    value: str, keys: Sequence[str], threshold: Column, window: int = 8, week: str = "week_start", by_metric: bool = True
) -> Column:
    """True where the complete ``window``-row mean of ``value`` reaches ``threshold``."""
    frame = series_window(keys, week, by_metric).rowsBetween(-(window - 1), 0)
    complete = F.count(value).over(frame) == window
    return complete & (F.avg(value).over(frame) >= threshold)


def baseline_threshold_col(keys: Sequence[str], metric: str = LEAD_METRIC, margin: float = 0.005) -> Column:
    """Median ``baseline_mean`` of the series' ``metric`` rows plus the margin (uses later weeks too)."""
    return F.median(F.when(F.col("metric") == metric, F.col("baseline_mean"))).over(_whole_series(keys)) + F.lit(margin)


def _first_position(hit: Column, keys: Sequence[str], pos: Column) -> Column:
    return F.min(F.when(hit, pos)).over(_whole_series(keys))


def with_lead_time(
    index: DataFrame,
    keys: Sequence[str],
    metric: str = LEAD_METRIC,
    week: str = "week_start",
    cfg: TrendConfig = TrendConfig(),
    pos_col: str = "_pos",
) -> DataFrame:
    """Attach the series' lead time (from ``metric``) to every row of a stacked trend table.

    ``index`` carries each row's zero-based series position in ``pos_col``;
    emitted rows are contiguous, so the renumbered position is ``pos - first_emitted``.
    The lead time repeats on every week and on the other metric's rows too.
    """
    p = F.col(pos_col) - F.lit(cfg.first_emitted)
    is_metric = F.col("metric") == metric
    thr = baseline_threshold_col(keys, metric, cfg.naive_margin)
    naive_hit = is_metric & moving_average_hit("recent_mean", keys, thr, cfg.naive_window, week)
    index_hit = is_metric & (F.col("trend_index") >= cfg.emerging_threshold)
    lead = _first_position(naive_hit, keys, p) - _first_position(index_hit, keys, p)
    return index.withColumn("lead_time_weeks", lead.cast("bigint"))


def _renumbered(index: DataFrame, keys: Sequence[str], metric: str, week: str) -> DataFrame:
    rows = select_metric(index, metric)
    return rows.withColumn("_p", F.row_number().over(Window.partitionBy(*keys).orderBy(week)) - 1)


def baseline_threshold(
    index: DataFrame, keys: Sequence[str], metric: str = LEAD_METRIC, margin: float = 0.005
) -> DataFrame:
    """One row per series: exact median of its ``baseline_mean`` plus ``margin``."""
    rows = select_metric(index, metric)
    return rows.groupBy(*keys).agg((F.median("baseline_mean") + F.lit(margin)).alias("baseline_threshold"))


def moving_average_trigger(
    index: DataFrame,
    keys: Sequence[str],
    metric: str = LEAD_METRIC,
    week: str = "week_start",
    cfg: TrendConfig = TrendConfig(),
    value: str = "recent_mean",
    threshold: float | None = None,
) -> DataFrame:
    """One row per series: first renumbered position where the moving average reaches the threshold.

    The threshold is the series' ``baseline_threshold`` unless a constant is given.
    """
    rows = _renumbered(index, keys, metric, week)
    thr = F.lit(threshold) if threshold is not None else baseline_threshold_col(keys, metric, cfg.naive_margin)
    hit = moving_average_hit(value, keys, thr, cfg.naive_window, week)
    return rows.withColumn("_hit", hit).groupBy(*keys).agg(
        F.min(F.when(F.col("_hit"), F.col("_p"))).cast("bigint").alias("naive_trigger")
    )


def index_trigger(
    index: DataFrame,
    keys: Sequence[str],
    metric: str = LEAD_METRIC,
    week: str = "week_start",
    threshold: float = 1.5,
    value: str = "trend_index",
) -> DataFrame:
    """One row per series: first renumbered position whose ``value`` reaches ``threshold``."""
    rows = _renumbered(index, keys, metric, week)
    return rows.groupBy(*keys).agg(
        F.min(F.when(F.col(value) >= threshold, F.col("_p"))).cast("bigint").alias("index_trigger")
    )


def lead_time(
    index: DataFrame, keys: Sequence[str], metric: str = LEAD_METRIC, week: str = "week_start", cfg: TrendConfig = TrendConfig()
) -> DataFrame:
    """One row per series with both triggers: naive minus index position, in series rows."""
    naive = moving_average_trigger(index, keys, metric, week, cfg)
    idx = index_trigger(index, keys, metric, week, cfg.emerging_threshold)
    both = naive.join(idx, list(keys))
    return both.select(
        *keys, (F.col("naive_trigger") - F.col("index_trigger")).alias("lead_time_weeks")
    ).filter(F.col("lead_time_weeks").isNotNull())


def trend_table(
    weekly: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = TREND_METRICS,
    volume: str = "traffic_sessions",
    week: str = "week_start",
    cfg: TrendConfig = TrendConfig(),
    lead_metric: str = LEAD_METRIC,
) -> DataFrame:
    """The full trend table: both metric scores, emerging and fatigue flags, lead time.

    One shuffle (by series key) and one sort carry every window: the scoring
    frames, the fatigue peak, the moving average and the per-series medians
    and first positions.
    """
    keys = list(keys)
    idx = multi_metric_index(weekly, metrics, keys, volume, week, cfg, keep_position=True)
    flagged = flag_fatigue(idx, keys, week, cfg)
    with_lead = with_lead_time(flagged, keys, lead_metric, week, cfg)
    return with_lead.drop("_pos")
