"""First-occurrence dedup over a stream, independent of micro-batch boundaries.

A streaming aggregation keyed by the dedup key keeps, in the state store,
the least ``(order..., payload)`` struct seen so far.  The state has no
expiry (every key stays seen across restarts, as a published-id set must)
and it lives in the query checkpoint.  In update mode each micro-batch emits
the keys whose winner changed; the sink writes that batch under its batch id
(replays replace it), and the current table is the least candidate per key
(see ``updates``, which also compacts the batches).
Because ``min`` is order-insensitive, the result is the same however the
records split into micro-batches, late records included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.sinks.tables import TableSink
from feedflow.streaming.runner import StreamSpec, run_all
from feedflow.streaming.updates import COMPACT_AFTER, UpdateTable


def winners(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Least ``order`` row per key, as a (streaming or batch) aggregation."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *payload)])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (*order, *payload)])


def first_occurrence_stream(spark: SparkSession, stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                            work: str, name: str = "first_occurrence") -> DataFrame:
    """Run the dedup query over everything available; return one row per key."""
    sink = TableSink(name, folder=f"{work}/tables", idempotent=True)
    spec = StreamSpec(name, winners(stream, keys, order), sink.write_batch, f"{work}/checkpoints/{name}",
                      output_mode="update")
    run_all(spark, [spec])
    table = UpdateTable(sink, keys, lambda updates: winners(updates, keys, order))
    table.compact(spark, after=COMPACT_AFTER)
    return table.read(spark)
