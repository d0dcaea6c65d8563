"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(n: Column | str, d: Column | str) -> Column:
    """``n / d`` as a double; NULL when ``d`` is NULL or zero."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


# Money is summed as exact decimals, so totals do not depend on row order or partitioning.
MONEY = "decimal(38,6)"


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column (summed as ``DECIMAL(38,6)``), returned as a double."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def week_start(d: Column | str) -> Column:
    """Monday on or before the date (or the calendar day of a timestamp), as a DATE."""
    return F.trunc(_col(d).cast("date"), "week")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons and averages skip it as a missing value."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def guarded_zscore(delta: Column, std: Column, flat_std: float = 1e-9) -> Column:
    """``delta / std``, but 0 when the deviation is flat (even if ``delta`` is NULL).

    A NULL deviation gives NULL.
    """
    return F.when(std <= F.lit(flat_std), F.lit(0.0)).otherwise(delta / std)


def seeded_uniform(salt: str, key: Column | str, seed: int = 7) -> Column:
    """A reproducible uniform value in [0, 1) for a row key.

    The first 8 hex digits of ``md5('<seed>|<salt>|<key>')`` read as an unsigned
    32-bit integer and divided by 2^32.  Unlike ``rand(seed)`` it does not
    depend on partitioning, so reruns and retried tasks draw the same values.
    """
    text = F.concat(F.lit(f"{seed}|{salt}|"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
