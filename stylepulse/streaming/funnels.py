"""Streaming weekly funnels: keep distinct-session counts current as click events arrive.

Each micro-batch is joined to the catalogue and written, cut down to cell, session
and event type, to the batch's own folder.  The current mart counts the sessions of
all batches at once, so no event is dropped however late it arrives, a repeated
event changes nothing, and no state is held in the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stylepulse.operators.funnel import session_funnel
from stylepulse.sources.staging import events_with_products
from stylepulse.streaming.changelog import batch_writer, read_changelog


def start_funnel_stream(
    events: DataFrame,
    products: DataFrame,
    keys: Sequence[str],
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the funnel stream into batch folders at ``sink_path``; restartable from ``checkpoint_path``.

    ``events`` is a stream of raw click events and ``products`` the static raw
    catalogue; only events of known products count.
    """
    writer = (
        events.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(sink_path, lambda b: events_with_products(b, products).select(*keys, "session_id", "event_type")))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_funnel(spark: SparkSession, sink_path: str, keys: Sequence[str], key_schema: str) -> DataFrame:
    """The funnel mart as of the last written batch: sessions per cell and step, plus rates."""
    return session_funnel(read_changelog(spark, sink_path, f"{key_schema}, session_id string, event_type string"), keys)
