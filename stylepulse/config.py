"""Shared parameters: the style key and the trend-scoring settings."""

from __future__ import annotations

from dataclasses import dataclass

# The six attributes that identify a style series, in trend-table order.
STYLE_KEY: tuple[str, ...] = ("brand", "region", "gender", "category", "silhouette", "color")

# Grain of the brand funnel, brand performance and collection marts (without week_start).
BRAND_CELL: tuple[str, ...] = ("region", "brand", "category", "gender")

# The two rates scored by the trend index, in stacking order.
TREND_METRICS: tuple[str, ...] = ("conversion_rate", "atc_rate")


@dataclass(frozen=True)
class TrendConfig:
    """Settings of the trend index, fatigue flag and lead-time backtest.

    Frames count observed rows of a series, not calendar weeks.  A row at
    zero-based position ``i`` uses the baseline rows ``i - (baseline_weeks +
    exclude_recent_weeks - 1)`` to ``i - (exclude_recent_weeks + 1)``, so the
    baseline holds at most ``baseline_weeks - 1`` rows, and rows with
    ``i < exclude_recent_weeks + 2`` are not emitted.
    """

    baseline_weeks: int = 12
    exclude_recent_weeks: int = 4
    recent_weeks: int = 3
    slope_weeks: int = 4
    min_sessions: float = 250
    emerging_threshold: float = 1.5
    fatiguing_threshold: float = -1.0
    momentum_weight: float = 0.65
    acceleration_weight: float = 0.35
    # Deviations at or below this count as flat; both z-scores are then 0.
    flat_std: float = 1e-9
    # Fatigue looks back over the current and this many minus one emitted rows.
    fatigue_lookback: int = 12
    # Lead-time backtest: moving-average window and the margin added to the median baseline.
    naive_window: int = 8
    naive_margin: float = 0.005

    @property
    def first_emitted(self) -> int:
        """Zero-based position of the first emitted row of a series."""
        return self.exclude_recent_weeks + 2
