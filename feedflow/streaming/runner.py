"""Running streaming queries: per-sink checkpoints, start all, await any.

Each sink gets its own query and checkpoint, so one sink's outage never
stalls the other and each resumes from its own progress.  A failure of any
query stops the others and is raised, instead of going unnoticed while
another query keeps running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


@dataclass
class StreamSpec:
    name: str
    frame: DataFrame
    writer: BatchWriter
    checkpoint: str
    output_mode: str = "append"


def start(spec: StreamSpec, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start one query writing micro-batches through ``spec.writer``."""
    w = (spec.frame.writeStream.queryName(spec.name).outputMode(spec.output_mode)
         .option("checkpointLocation", spec.checkpoint).foreachBatch(spec.writer))
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def run_all(spark: SparkSession, specs: list[StreamSpec], available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start every query, then wait for any to end; a failure ends them all and is raised."""
    # An earlier query's failure would end the wait below.
    spark.streams.resetTerminated()
    queries = [start(s, available_now, processing_time) for s in specs]
    pending = list(queries)
    try:
        while pending:
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    if q.exception() is not None:
                        raise RuntimeError(f"query {q.name} failed: {q.exception()}")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def run_to_end(spark: SparkSession, spec: StreamSpec) -> StreamingQuery:
    """Process everything available now through one query, then stop."""
    return run_all(spark, [spec])[0]
