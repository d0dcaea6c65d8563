"""stylepulse: weekly retail merchandising signals on Spark.

From a clothing shop's catalogue, click log, orders, order lines and weekly
deliveries, stylepulse builds weekly conversion funnels and sell-through,
markdown and return measures, scores every style's weekly series for rising
and fading demand, backtests how early those signals fire against a moving
average, and produces dashboard tables and CSV extracts.

Every operator is a lazy DataFrame transformation built from Spark's own
joins, aggregates and windows; only the sinks and jobs in ``plans`` trigger
actions.
"""

from stylepulse.config import STYLE_KEY, TrendConfig

__all__ = ["STYLE_KEY", "TrendConfig"]
