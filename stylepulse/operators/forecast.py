"""Forecasts of weekly units for many series at once.

A series' forecast is the mean of its last weeks.  How many weeks is learnt from all
series together: the number whose means would have come closest to the weeks that
followed, at every earlier point in time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of weeks to choose from, and the one taken when there is too little history to compare.
WEEKS, DEFAULT_WEEKS = (2, 3, 4, 6, 8, 12), 4


def fill_weeks(units: DataFrame, keys: Sequence[str], first: dt.date, last: dt.date) -> DataFrame:
    """Every series and Monday from ``first`` to ``last``, with 0 units where there were none."""
    mondays = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    every = units.select(*keys).distinct().select(*keys, mondays)
    return every.join(units, [*keys, "week_start"], "left").fillna(0, subset=["units_sold"])


def forecast_units(units: DataFrame, keys: Sequence[str], start: dt.date, n_weeks: int = 4) -> DataFrame:
    """``keys``, ``week_start`` and ``forecast_units`` for ``n_weeks`` Mondays from ``start`` on.

    ``units`` has ``units_sold`` once for each series and Monday; only weeks before
    ``start`` are used, and only series with a row there are forecast.  Weeks without
    a row count as 0.
    """
    past = units.filter(F.col("week_start") < F.lit(start))
    first = past.agg(F.min("week_start")).first()[0] or start
    weekly = fill_weeks(past, keys, min(first, start - dt.timedelta(days=7)), start - dt.timedelta(days=7))
    series = Window.partitionBy(*keys).orderBy("week_start")
    means = [F.avg("units_sold").over(series.rowsBetween(1 - n, 0)).alias(f"mean_{n}") for n in WEEKS]
    later = [F.lead("units_sold", k).over(series).alias(f"later_{k}") for k in range(1, n_weeks + 1)]
    scored = weekly.select(*keys, "week_start", F.row_number().over(series).alias("n"), *means, *later)
    comparable = scored.filter((F.col("n") >= max(WEEKS)) & F.col(f"later_{n_weeks}").isNotNull())
    misses = [F.sum(sum((F.col(f"mean_{n}") - F.col(f"later_{k}")) ** 2 for k in range(1, n_weeks + 1))) for n in WEEKS]
    found = comparable.agg(*misses).first()
    best = DEFAULT_WEEKS if None in found else min(zip(found, WEEKS, strict=True))[1]
    latest = scored.filter(F.col("week_start") == F.lit(start - dt.timedelta(days=7)))
    ahead = F.explode(F.array(*[F.lit(start + dt.timedelta(days=7 * k)) for k in range(n_weeks)]))
    return latest.select(*keys, ahead.alias("week_start"), F.col(f"mean_{best}").alias("forecast_units"))


def compare_with_sales(forecast: DataFrame, units: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The forecast beside ``units_sold``, what was then sold."""
    return forecast.join(units, [*keys, "week_start"], "left").select(*keys, "week_start", "forecast_units", F.coalesce("units_sold", F.lit(0)).alias("units_sold"))
