"""Tables kept as logs of updates, as streams in update mode write them, with compaction.

Every batch adds the rows that changed, and a row may change often. Compaction folds
all batches so far into a snapshot, in buckets of their keys, so that a read folds only
the snapshot and the batches after it. A snapshot counts once its mark is written; one
that was cut short is ignored and written again. Readers never wait, and no file is
removed under them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.responses import latest_per_key
from feedflow.sinks.tables import BATCH_COLUMN, TableSink
from feedflow.sources.tables import read_landed

# Batches after which a finished run compacts its table.
COMPACT_AFTER = 50


@dataclass
class UpdateTable:
    """The current rows of ``sink``, whose updates ``fold`` reduces to one row per key.

    ``fold`` gets and returns all columns, the batch number among them, and gives the
    same rows when it is applied to part of the updates first.
    """

    sink: TableSink
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]

    @property
    def folder(self) -> str:
        return f"{self.sink.path}-snapshots"

    def compacted(self, spark: SparkSession) -> int:
        """The last batch in the newest snapshot; -1 without one."""
        marks = read_landed(spark.read.schema("upto bigint").json, f"{self.folder}/marks")
        return -1 if marks is None else marks.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]

    def _folded(self, spark: SparkSession, upto: int) -> DataFrame:
        updates = spark.read.parquet(self.sink.path)
        if upto >= 0:
            old = spark.read.parquet(f"{self.folder}/upto={upto}")
            updates = updates.filter(F.col(BATCH_COLUMN) > upto).unionByName(old)
        return self.fold(updates)

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, without the batch number."""
        return self._folded(spark, self.compacted(spark)).drop(BATCH_COLUMN)

    def compact(self, spark: SparkSession, after: int = 1) -> bool:
        """Writes a snapshot if ``after`` or more batches have come since the last one."""
        upto = self.compacted(spark)
        last = spark.read.parquet(self.sink.path).agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None or last - upto < after:
            return False
        self._folded(spark, upto).repartition(*self.keys).write.mode("overwrite").parquet(f"{self.folder}/upto={last}")
        spark.createDataFrame([(last,)], "upto bigint").coalesce(1).write.mode("append").json(f"{self.folder}/marks")
        return True


def final_rows(spark: SparkSession, sink: TableSink, keys: Sequence[str]) -> DataFrame:
    """The last emitted row per key of an update-mode sink, which is compacted now and then."""
    table = UpdateTable(sink, keys, lambda updates: latest_per_key(updates, keys, [BATCH_COLUMN]))
    table.compact(spark, after=COMPACT_AFTER)
    return table.read(spark)
