"""Stateful streaming aggregates: running counts and tumbling or sliding event-time windows.

The same functions work on a bounded DataFrame, which gives the batch result a stream's
final state must equal. Without a watermark, late rows keep updating their window and the
state is never dropped; with one, windows older than the watermark are finalised and their
state is evicted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_count(stream: DataFrame, key: str, name: str = "count") -> DataFrame:
    """All-time count per key; a null key is its own group."""
    return stream.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias(name))


def window_count(stream: DataFrame, ts: str, size: str, slide: str | None = None, keys: Sequence[str] = (),
                 name: str = "count", watermark: str | None = None) -> DataFrame:
    """Rows per event-time window (half-open, aligned to the epoch) and key; null times are not counted."""
    rows = stream.filter(F.col(ts).isNotNull())
    if watermark:
        rows = rows.withWatermark(ts, watermark)
    win = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    counted = rows.groupBy(win.alias("w"), *[F.col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *[F.col(k) for k in keys], name
    )


def tumbling_count(stream: DataFrame, ts: str, size: str = "1 minute", keys: Sequence[str] = (),
                   name: str = "count", watermark: str | None = None) -> DataFrame:
    return window_count(stream, ts, size, None, keys, name, watermark)


def sliding_count(stream: DataFrame, ts: str, size: str = "30 minutes", slide: str = "5 minutes",
                  name: str = "count", watermark: str | None = None) -> DataFrame:
    """Each row counts in every window that holds it (size / slide windows)."""
    return window_count(stream, ts, size, slide, (), name, watermark)
