"""How likely each order line is to come back, learnt from lines whose outcome is known.

A logistic regression on what is known when the order is placed: category, gender,
collection, markdown, order discount and quantity.  Its weights are held back the
more, the fewer lines there are to learn from, so with little data all lines get about
the share that was returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that a line is judged by; text is taken as it is, missing values have no weight.
TEXT_FEATURES, NUMBER_FEATURES = ("category", "gender", "collection"), ("markdown_pct", "discount_pct", "several")
#: Slots for the weights of different feature values.
SLOTS = 1 << 12
#: Expected size of a weight, as a standard deviation.
WEIGHT_SIZE = 0.4
#: The share of returns that is assumed without any known outcome.
ASSUMED_SHARE = 0.12


def lines_with_features(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines of known orders with ``order_ts`` and the features.

    Copied headers do not multiply lines, and of a product's listings one is taken,
    the same for all its lines.  Unknown products keep their lines.
    """
    headers = orders.select("order_id", "order_ts", "discount_pct").dropDuplicates(["order_id"])
    listing = products.groupBy("product_id").agg(F.min(F.struct(*TEXT_FEATURES)).alias("listing"))
    lines = items.join(headers, "order_id").join(listing, "product_id", "left").withColumn("several", (F.col("quantity") > 1).cast("double"))
    return lines.select("order_id", "product_id", "order_ts", "is_returned", "listing.*", *NUMBER_FEATURES)


def score_return_risk(lines: DataFrame, start: dt.date) -> DataFrame:
    """``order_id``, ``product_id`` and ``return_probability`` of all lines ordered on ``start`` or later.

    Only earlier lines with an outcome are learnt from.  If all of those were returned,
    or none, every line gets that share; without any it gets ``ASSUMED_SHARE``.
    """
    is_new = F.col("order_ts") >= F.lit(start).cast("timestamp_ntz")
    known, new = lines.filter(~is_new & F.col("is_returned").isin(0, 1)), lines.filter(is_new)
    n, returned = known.agg(F.count("*"), F.sum("is_returned")).first()
    if not n or returned in (0, n):
        return new.select("order_id", "product_id", F.lit(returned / n if n else ASSUMED_SHARE).alias("return_probability"))
    hasher = FeatureHasher(inputCols=[*TEXT_FEATURES, *NUMBER_FEATURES], outputCol="features", numFeatures=SLOTS)
    regression = LogisticRegression(labelCol="is_returned", regParam=1 / (n * WEIGHT_SIZE**2), standardization=False)
    # The hasher skips missing numbers only when they are missing as text is, so they count as 0 here.
    model = regression.fit(hasher.transform(known.fillna(0.0, list(NUMBER_FEATURES))))
    scored = model.transform(hasher.transform(new.fillna(0.0, list(NUMBER_FEATURES))))
    return scored.select("order_id", "product_id", vector_to_array("probability")[1].alias("return_probability"))
