"""Event-time windows that are emitted once they have closed.

Every micro-batch adds its own counts, sums and extremes per window to a table, and
reading folds them. The stream itself keeps no windows in its state, so a row counts
in its window however late it lands, and old windows cost no memory.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.sinks.tables import BATCH_COLUMN, TableSink
from feedflow.streaming.runner import StreamSpec, run_all
from feedflow.streaming.updates import COMPACT_AFTER, UpdateTable

# For each result column, how it follows from events, and how partial results add up.
Measures = dict[str, tuple[Column, Callable[[str], Column]]]


def closed_windows(spark: SparkSession, events: DataFrame, name: str, work: str, key: str, width: str,
                   measures: Measures, time: str = "polled_at", lateness: timedelta | None = None) -> DataFrame:
    """Reads the stream ``events`` to its end and returns ``key``, ``window_start``, ``window_end`` and ``measures``
    of each tumbling window that can no longer change.

    Without ``lateness`` the end of the input closes all windows. A stream that goes on
    names the longest time by which events arrive late: windows that ended at least that
    long before the newest event are closed, later ones wait for a further call. The
    folder ``work`` holds the partial results and the stream's place in its input.
    """
    window = [key, "window_start", "window_end"]
    sink = TableSink(name, folder=f"{work}/tables", idempotent=True)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(key, F.window(time, width).alias("_w")).agg(
            *[c.alias(n) for n, (c, _) in measures.items()], F.max(time).alias("_newest"))
        sink.write_batch(parts.select(key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                                      "_newest", *measures), batch_id)

    def fold(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*window).agg(*[add(n).alias(n) for n, (_, add) in measures.items()],
                                          F.max("_newest").alias("_newest"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN))

    run_all(spark, [StreamSpec(name, events, add_batch, f"{work}/checkpoints/windows")])
    table = UpdateTable(sink, window, fold)
    table.compact(spark, after=COMPACT_AFTER)
    windows = table.read(spark)
    if lateness is not None:
        newest = windows.agg(F.max("_newest")).first()[0]
        windows = windows.filter(F.col("window_end") <= F.lit(newest and newest - lateness))
    return windows.select(*window, *measures)
