"""Streaming weekly collection sales from two streams: order headers and order lines.

A line may arrive long before or after its header, and lines carry no time, so
no watermark could say when to forget one.  Therefore nothing is kept in the
executors' state: each micro-batch stores its arrivals in buckets of consecutive
order ids, and joins them with the earlier arrivals of the same buckets.  Every
header repeat meets every line of its order once, whenever they arrive.

The joined lines of a batch are enriched with the catalogue and added up to
partial sums per collection cell; the mart is the sum of all partials.  A batch
that runs again after a failure overwrites its own arrivals and partials and
looks only at those of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from stylepulse.functions.expressions import MONEY
from stylepulse.operators.sales import COLLECTION_KEYS
from stylepulse.sources.staging import order_lines, stage_order_headers, stage_order_items, stage_products
from stylepulse.sources.tables import INPUT_SCHEMAS, bind_by_name
from stylepulse.streaming.changelog import batch_writer, read_changelog

#: Order ids that share a bucket of stored arrivals.
ORDERS_PER_BUCKET = 1_000_000
BUCKET = "order_bucket"

PARTIAL_SCHEMA = (
    "week_start date, region string, brand string, category string, gender string, collection string, "
    "units_sold bigint, revenue_gross decimal(38,6), revenue_discounted decimal(38,6), units_returned bigint, "
    "markdown_sum double, markdown_count bigint, batch_id bigint"
)


def partial_sales(lines: DataFrame, products: DataFrame, markdown_cutoff: float = 0.05) -> DataFrame:
    """Additive partial aggregates of joined order lines per collection cell (money as exact decimals)."""
    p = stage_products(products).select("product_id", "brand", "category", "gender", "collection")
    enriched = lines.join(p, "product_id")
    gross = F.col("gross_revenue")
    return enriched.groupBy(*COLLECTION_KEYS).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(gross.cast(MONEY)).alias("revenue_gross"),
        F.sum(F.when(F.col("markdown_pct") > markdown_cutoff, gross).otherwise(F.lit(0.0)).cast(MONEY)).alias(
            "revenue_discounted"
        ),
        F.sum("is_returned").alias("units_returned"),
        F.sum("markdown_pct").alias("markdown_sum"),
        F.count("markdown_pct").alias("markdown_count"),
    )


def join_arrivals(batch: DataFrame, batch_id: int, arrivals_path: str) -> DataFrame:
    """Stores a batch of headers and lines and returns the order lines that it completes."""
    spark, schema = batch.sparkSession, batch.schema
    own = f"{arrivals_path}/batch_id={batch_id}"
    batch.write.mode("overwrite").partitionBy(BUCKET).parquet(own)
    new = spark.read.schema(schema).parquet(own)
    buckets = [r[0] for r in new.select(BUCKET).distinct().collect()]  # one number for each million of order ids
    every = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(arrivals_path)
    old = every.filter((F.col("batch_id") < batch_id) & F.col(BUCKET).isin(buckets)).drop("batch_id")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.filter(F.col(name).isNotNull()).select(f"{name}.*")

    def joined(headers: DataFrame, lines: DataFrame) -> DataFrame:
        return order_lines(stage_order_headers(side(headers, "header")), stage_order_items(side(lines, "line")))

    return joined(new, new.unionByName(old)).unionByName(joined(old, new))


def _one_stream(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Both streams in one, so that a batch holds what arrived on either."""

    def as_column(rows: DataFrame, table: str, name: str) -> DataFrame:
        columns = [c for c, _ in INPUT_SCHEMAS[table]]
        bucket = F.floor(F.col("order_id") / ORDERS_PER_BUCKET).alias(BUCKET)
        return bind_by_name(rows, table).select(F.struct(*columns).alias(name), bucket)

    return as_column(headers, "shop_orders", "header").unionByName(as_column(items, "order_items", "line"), allowMissingColumns=True)


def start_sales_stream(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the two-stream sales job into a changelog of partial sums at ``sink_path``; arrivals are kept beside it."""
    arrivals_path = f"{sink_path.rstrip('/')}-arrivals"
    write_partials = batch_writer(sink_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partials(partial_sales(join_arrivals(batch, batch_id, arrivals_path), products), batch_id)

    writer = _one_stream(headers, items).writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(handle)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_collection_sales(spark: SparkSession, sink_path: str) -> DataFrame:
    """Collection sales as of the last committed batch: partial sums added up per cell.

    Sums of partial sums skip NULLs exactly like one sum over all lines; the
    mean markdown is the summed markdown over the count of non-NULL markdowns.
    """
    parts = read_changelog(spark, sink_path, PARTIAL_SCHEMA)
    totals = parts.groupBy(*COLLECTION_KEYS).agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue_gross").cast("double").alias("revenue_gross"),
        F.sum("revenue_discounted").cast("double").alias("revenue_discounted"),
        F.sum("units_returned").alias("units_returned"),
        F.try_divide(F.sum("markdown_sum"), F.sum("markdown_count").cast("double")).alias("avg_markdown_pct"),
    )
    return totals
