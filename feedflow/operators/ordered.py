"""Order-dependent operators that stay distributed.

A window without a partition key, or one partitioned by a key that holds a
large share of the rows (a topic partition, a hot account), funnels that
share into a single task.  The operators here avoid that:

* ``global_rank`` numbers rows in a total order the way ``zipWithIndex``
  does: range-partition and sort, count rows per partition (one small row per
  partition reaches the driver), then add each partition's starting offset.
* ``running_max_before`` and ``running_sum_before`` compute, per group, the
  greatest value or the sum over rows earlier in an order.  Rows are cut into chunks of the order column,
  so a hot group spreads over many tasks; chunk maxima form
  a small table whose prefix maxima are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.session import shared_dir

_ROW_ID_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _reliable(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: list[Column], rank: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank`` column in the total order ``order`` (ties broken by position).

    Fully distributed: no single-task window.  The partitioned, numbered
    frame is checkpointed so both passes see identical row positions even if
    an executor is lost between them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    numbered = _reliable(numbered)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    starts, run = [], 0
    for pid, cnt in sorted((r["_pid"], r["_n"]) for r in counts):
        starts.append((pid, run))
        run += cnt
    offsets = spark.createDataFrame(starts or [(0, 0)], "_pid int, _start long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_ID_BITS)
    return numbered.join(F.broadcast(offsets), "_pid").withColumn(rank, F.col("_start") + local + 1).drop("_pid", "_mid", "_start")


def running_max_before(df: DataFrame, group: str | None, order: str, value: str, out: str,
                       rows_per_chunk: int = 1_000_000) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``group`` with a lower ``order``.

    Null for each group's first row.  Orders are whole numbers, distinct within
    a group and mostly without gaps, as topic offsets are.  Without a ``group``
    all rows are one.
    """
    return _running_before(df, group, order, value, out, rows_per_chunk, F.max, F.greatest)


def running_sum_before(df: DataFrame, group: str | None, order: str, value: str, out: str,
                       rows_per_chunk: int = 1_000_000) -> DataFrame:
    """As ``running_max_before``, with the sum of ``value``; 0 for each group's first row."""
    def add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return _running_before(df, group, order, value, out, rows_per_chunk, F.sum, add)


def _running_before(df, group, order, value, out, rows_per_chunk, fold, join) -> DataFrame:
    groups = [group] if group else []
    c = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(rows_per_chunk)))
    per_chunk = c.groupBy(*groups, "_chunk").agg(fold(value).alias("_all"))
    # Over earlier chunks: a window over the small chunk table.
    w_chunks = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.withColumn("_before", fold("_all").over(w_chunks)).select(*groups, "_chunk", "_before")
    w_rows = Window.partitionBy(*groups, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = c.withColumn("_inner", fold(value).over(w_rows)).join(prefix, [*groups, "_chunk"], "left")
    return joined.withColumn(out, join(F.col("_inner"), F.col("_before"))).drop("_chunk", "_inner", "_before")


def lookup_join(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a dimension without a hint.

    Adaptive execution measures the dimension's bytes: one under the session's
    broadcast threshold is broadcast, a larger one is shuffled with skewed
    partitions split.
    """
    return facts.join(dim, on, how)
