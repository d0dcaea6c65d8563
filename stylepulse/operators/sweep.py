"""Backtests of the trend detector over a grid of settings, on one sort of the series."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.config import TrendConfig
from stylepulse.functions.expressions import guarded_zscore, nan_to_null
from stylepulse.operators.trend import drop_incomplete_keys, rolling_slope

BASELINE_WEEKS, RECENT_WEEKS, THRESHOLDS = (8, 12, 16), (2, 3, 4), (1.0, 1.5, 2.0)


def sweep_detector(
    weekly: DataFrame,
    keys: Sequence[str],
    value: str = "conversion_rate",
    baselines: Sequence[int] = BASELINE_WEEKS,
    recents: Sequence[int] = RECENT_WEEKS,
    thresholds: Sequence[float] = THRESHOLDS,
    cfg: TrendConfig = TrendConfig(),
) -> DataFrame:
    """One row for each setting: how many series each detector fires on, and how much earlier the trend index does.

    Columns: ``baseline_weeks``, ``recent_weeks``, ``emerging_threshold``,
    ``scored_styles``, ``index_hits``, ``naive_hits``, ``both_hits``,
    ``earlier_hits`` and ``avg_lead_time``.  Everything else is as in ``cfg``.
    """
    series = Window.partitionBy(*keys).orderBy("week_start")
    y = F.col("_y")
    rows = drop_incomplete_keys(weekly, keys).select(*keys, "week_start", nan_to_null(value).alias("_y"))
    position = F.row_number().over(series) - 1
    lags = [F.lag("_y", k).over(series) for k in range(cfg.slope_weeks)]
    columns = [(position - cfg.first_emitted).alias("p"), rolling_slope(position, lags, cfg.slope_weeks).alias("slope")]
    for b in baselines:
        frame = series.rowsBetween(-(b + cfg.exclude_recent_weeks - 1), -(cfg.exclude_recent_weeks + 1))
        deviation = F.when(F.count(F.lit(1)).over(frame) >= 3, F.stddev_samp(y).over(frame)).otherwise(F.stddev_pop(y).over(frame))
        columns += [F.avg(y).over(frame).alias(f"mean_{b}"), deviation.alias(f"std_{b}")]
    columns += [F.avg(y).over(series.rowsBetween(1 - r, 0)).alias(f"recent_{r}") for r in recents]
    scored = rows.select(*keys, "week_start", *columns).filter("p >= 0")

    last = series.rowsBetween(1 - cfg.naive_window, 0)
    limits = [(F.median(f"mean_{b}").over(Window.partitionBy(*keys)) + cfg.naive_margin).alias(f"limit_{b}") for b in baselines]
    averages = [F.when(F.count(f"recent_{r}").over(last) == cfg.naive_window, F.avg(f"recent_{r}").over(last)).alias(f"average_{r}") for r in recents]
    scored = scored.select("*", *limits, *averages)

    def first(hit: Column) -> Column:
        return F.min(F.when(hit, F.col("p")))

    settings = []
    for b, r in product(baselines, recents):
        momentum = guarded_zscore(F.col(f"recent_{r}") - F.col(f"mean_{b}"), F.col(f"std_{b}"), cfg.flat_std)
        acceleration = guarded_zscore(F.col("slope"), F.col(f"std_{b}"), cfg.flat_std)
        index = cfg.momentum_weight * momentum + cfg.acceleration_weight * acceleration
        naive = first(F.col(f"average_{r}") >= F.col(f"limit_{b}"))
        for t in thresholds:
            named = {"baseline_weeks": F.lit(b).cast("long"), "recent_weeks": F.lit(r).cast("long"), "emerging_threshold": F.lit(float(t))}
            settings.append(F.struct(*[c.alias(n) for n, c in named.items()], naive.alias("naive"), first(index >= t).alias("index")))
    fired = scored.groupBy(*keys).agg(F.array(*settings).alias("settings")).select(F.inline("settings"))
    lead = F.col("naive") - F.col("index")
    return fired.groupBy("baseline_weeks", "recent_weeks", "emerging_threshold").agg(
        F.count("*").alias("scored_styles"),
        F.count("index").alias("index_hits"),
        F.count("naive").alias("naive_hits"),
        F.count(lead).alias("both_hits"),
        F.count(F.when(lead > 0, 1)).alias("earlier_hits"),
        F.avg(lead).alias("avg_lead_time"),
    )
