"""Trend index: score each keyed weekly series for emerging and fading demand.

A series is one value of ``keys`` ordered by week; frames count observed rows,
not calendar weeks (gaps are not filled unless the caller fills them, see
``fill_weekly_gaps``).  For a row at zero-based position ``i``, with the
defaults of ``TrendConfig``:

* baseline: rows ``i-15`` to ``i-5`` (at most 11 rows); mean and deviation of
  the non-NULL values, the sample deviation when the frame holds at least 3
  rows (NULLs counted) and the population deviation otherwise;
* recent mean: non-NULL mean of rows ``i-2`` to ``i``;
* slope: least-squares slope of the last 4 values against position, NULL if
  any of them is NULL;
* momentum_z and accel_z: the recent mean's distance from the baseline mean,
  and the slope, in baseline deviations; 0 when the deviation is flat;
* trend_index = 0.65 * momentum_z + 0.35 * accel_z, emerging at 1.5 or more
  when the row's volume reaches 250 sessions.

Rows with ``i < 6`` are not emitted.  Everything runs as window functions
over one hash partitioning by series key and one sort; a series grows by one
row per week, so no window partition can grow with the click log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stylepulse.config import TrendConfig
from stylepulse.functions.expressions import guarded_zscore, nan_to_null

_Y, _V, _POS = "_y", "_v", "_pos"


def series_window(keys: Sequence[str], week: str = "week_start", by_metric: bool = True):
    """Ordered window over one series (keys, plus ``metric`` when scores are stacked)."""
    part = [*keys, "metric"] if by_metric else list(keys)
    return Window.partitionBy(*part).orderBy(week)


def drop_incomplete_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose series key has a NULL part belong to no series."""
    return df.dropna(subset=list(keys))


def rolling_slope(pos: Column, lags: Sequence[Column], slope_weeks: int) -> Column:
    """Least-squares slope of the last ``min(S, i+1)`` values against position.

    ``lags[k]`` is the value ``k`` rows back (``lags[0]`` the current one).
    Any NULL among the values used makes the slope NULL; fewer than two rows give 0.
    """
    out = F.lit(0.0)
    for m in range(2, slope_weeks + 1):
        xbar = (m - 1) / 2.0
        denom = sum((x - xbar) ** 2 for x in range(m))
        num = None
        for k in range(m):
            term = lags[k] * F.lit((m - 1 - k) - xbar)
            num = term if num is None else num + term
        out = F.when(pos + 1 >= F.lit(m), num / F.lit(denom)).otherwise(out)
    return out


def score_long(long: DataFrame, keys: Sequence[str], week: str = "week_start", cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Score a long series table with columns ``keys``, ``week``, ``metric``, ``_y`` and ``_v``.

    Returns the emitted rows with ``keys``, ``week``, ``metric`` and the score
    columns, plus the zero-based position ``_pos`` of each row in its series.
    """
    keys = list(keys)
    w = series_window(keys, week)
    B, E, R = cfg.baseline_weeks, cfg.exclude_recent_weeks, cfg.recent_weeks
    base = w.rowsBetween(-(B + E - 1), -(E + 1))
    recent = w.rowsBetween(-(R - 1), 0)

    y = F.col(_Y)
    frame_rows = F.count(F.lit(1)).over(base)
    windowed = long.select(
        *keys,
        week,
        "metric",
        _V,
        (F.row_number().over(w) - 1).alias(_POS),
        F.avg(y).over(base).alias("baseline_mean"),
        F.when(frame_rows >= 3, F.stddev_samp(y).over(base)).otherwise(F.stddev_pop(y).over(base)).alias("baseline_std"),
        F.avg(y).over(recent).alias("recent_mean"),
        y.alias("_lag0"),
        *[F.lag(_Y, k).over(w).alias(f"_lag{k}") for k in range(1, cfg.slope_weeks)],
    )
    lags = [F.col(f"_lag{k}") for k in range(cfg.slope_weeks)]
    scored = windowed.withColumn("_slope", rolling_slope(F.col(_POS), lags, cfg.slope_weeks))
    std = F.col("baseline_std")
    momentum = guarded_zscore(F.col("recent_mean") - F.col("baseline_mean"), std, cfg.flat_std)
    accel = guarded_zscore(F.col("_slope"), std, cfg.flat_std)
    emitted = scored.filter(F.col(_POS) >= cfg.first_emitted) if B >= 2 else scored.filter(F.lit(False))
    with_z = emitted.select(
        *keys,
        week,
        "metric",
        "baseline_mean",
        "baseline_std",
        "recent_mean",
        momentum.alias("momentum_z"),
        accel.alias("accel_z"),
        F.col(_V).alias("traffic_sessions"),
        _POS,
    )
    ti = F.lit(cfg.momentum_weight) * F.col("momentum_z") + F.lit(cfg.acceleration_weight) * F.col("accel_z")
    with_ti = with_z.withColumn("trend_index", ti)
    emerging = F.coalesce(
        (F.col("trend_index") >= cfg.emerging_threshold) & (F.col("traffic_sessions") >= F.lit(float(cfg.min_sessions))),
        F.lit(False),
    )
    return with_ti.select(
        *keys,
        week,
        "metric",
        "baseline_mean",
        "baseline_std",
        "recent_mean",
        "momentum_z",
        "accel_z",
        "trend_index",
        "traffic_sessions",
        emerging.alias("is_emerging"),
        _POS,
    )


def long_series(
    df: DataFrame,
    metrics: Sequence[str],
    keys: Sequence[str],
    volume: str = "traffic_sessions",
    week: str = "week_start",
    cluster: bool = False,
) -> DataFrame:
    """Stack the metric columns of a weekly table into (keys, week, metric, _y, _v) rows.

    NULL and NaN values stay as NULL rows, so positions are not shifted.  With
    ``cluster=True`` the rows are hash-partitioned by the series key first, so
    every later window and aggregate keyed by the series key (with or without
    ``metric``) reuses that one shuffle.
    """
    keys = list(keys)
    base = drop_incomplete_keys(df, keys).select(
        *keys,
        week,
        nan_to_null(volume).alias(_V),
        *[nan_to_null(m).alias(m) for m in metrics],
    )
    if cluster:
        base = base.repartition(*[F.col(k) for k in keys])
    if len(metrics) == 1:
        return base.select(*keys, week, _V, F.lit(metrics[0]).alias("metric"), F.col(metrics[0]).alias(_Y))
    # inline(array(struct)) rather than unpivot: the generator keeps the child's
    # hash partitioning, where unpivot's Expand would force another shuffle.
    stacked = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias(_Y)) for m in metrics]))
    return base.select(*keys, week, _V, stacked)


def trend_index(
    df: DataFrame,
    metric: str,
    keys: Sequence[str],
    volume: str = "traffic_sessions",
    week: str = "week_start",
    cfg: TrendConfig = TrendConfig(),
) -> DataFrame:
    """Score one metric of every series: baseline, recent mean, z-scores, index, emerging flag."""
    long = long_series(df, [metric], keys, volume, week)
    return score_long(long, keys, week, cfg).drop(_POS)


def multi_metric_index(
    df: DataFrame,
    metrics: Sequence[str],
    keys: Sequence[str],
    volume: str = "traffic_sessions",
    week: str = "week_start",
    cfg: TrendConfig = TrendConfig(),
    keep_position: bool = False,
) -> DataFrame:
    """Score several metrics of every series and stack them, keyed also by ``metric``."""
    long = long_series(df, metrics, keys, volume, week, cluster=True)
    out = score_long(long, keys, week, cfg)
    return out if keep_position else out.drop(_POS)


def fatigue_peak(keys: Sequence[str], cfg: TrendConfig = TrendConfig(), week: str = "week_start") -> Column:
    """Highest non-NULL score over the current and previous emitted rows of the series."""
    w = series_window(keys, week).rowsBetween(-(cfg.fatigue_lookback - 1), 0)
    return F.max("trend_index").over(w)


def flag_fatigue(index: DataFrame, keys: Sequence[str], week: str = "week_start", cfg: TrendConfig = TrendConfig()) -> DataFrame:
    """Add ``is_fatiguing``: score at or below -1.0 within 12 emitted rows of a peak at or above 1.5.

    Uses the score only, so a low-traffic series can fatigue without having
    emerged.  Each (keys, metric) is its own series.
    """
    peak = fatigue_peak(keys, cfg, week)
    flag = F.coalesce(
        (F.col("trend_index") <= cfg.fatiguing_threshold) & (peak >= cfg.emerging_threshold), F.lit(False)
    )
    return index.withColumn("is_fatiguing", flag)


def fill_weekly_gaps(
    df: DataFrame,
    keys: Sequence[str],
    week: str = "week_start",
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """One row per series and Monday from the series' first to its last week.

    Weeks present keep their values; added weeks take ``fill`` values (other
    columns NULL).  Series with a NULL key part are dropped.
    """
    return add_missing_weeks(drop_incomplete_keys(df, keys), keys, week, fill)


def add_missing_weeks(
    df: DataFrame,
    keys: Sequence[str],
    week: str = "week_start",
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """``fill_weekly_gaps`` for keys of which NULL is a value like any other.

    Each row adds the Mondays up to the next row of its series, so the input is
    read once and clustered by series key once.  Rows without a week drop out.
    """
    following = F.lead(week).over(series_window(keys, week, by_metric=False))
    until = F.greatest(F.col(week), F.date_sub(following, 7))
    spread = df.withColumn("_until", until).withColumn("_week", F.explode(F.sequence(week, "_until", F.expr("INTERVAL 7 DAYS"))))

    def value(c: str) -> Column:
        if c == week:
            return F.col("_week").alias(c)
        if c in keys:
            return F.col(c)
        added = F.lit((fill or {}).get(c)).cast(df.schema[c].dataType)
        return F.when(F.col("_week") == F.col(week), F.col(c)).otherwise(added).alias(c)

    return spread.select(*[value(c) for c in df.columns])
