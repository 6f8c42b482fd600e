"""Streaming decode of the market-feed log, with the same rows and quarantine as batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketframe.sources.feed import decode_feed, feed_quarantine
from marketframe.streaming.sinks import batch_tables


def start_feed_decode_stream(messages: DataFrame, rows_path: str, quarantine_path: str, checkpoint: str,
                             trigger: str = "availableNow") -> StreamingQuery:
    """Decode each micro-batch into the row table and quarantine the unreadable messages."""
    return batch_tables(
        messages,
        {rows_path: decode_feed, quarantine_path: feed_quarantine},
        checkpoint,
        trigger=trigger,
    )
