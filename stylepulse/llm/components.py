"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``links`` (``a``, ``b``).

    In each pass a node takes the smallest component among its neighbours and
    then that component's own, so the passes grow with the logarithm of the
    longest path.  Every pass reads ``links`` again, which should be a stored
    table, and the stored result of the pass before.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "node")
    labels = stored(labels, "components")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("beyond"))
        closer = closer.join(jump, "new", "left").select("node", F.least("new", "beyond").alias("component"), (F.least("new", "beyond") != F.col("component")).alias("moved"))
        closer = stored(closer, "components")
        labels = closer.drop("moved")
        if closer.filter("moved").isEmpty():
            return labels
