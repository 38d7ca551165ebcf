"""A streaming source of account ids that counts down from a start, its offset being the cursor.

Each trigger hands out the next runs of ids as a span, one row however long it is. So recorded
responses are scanned in a time that follows their number and not the width of the id space, and
only a scan that asks about every id lists them all. Spark keeps the cursor in the query's checkpoint: it moves when
a batch is planned, and a batch cut short is handed out again with the same ids. So a stopped
scan goes on at the next id, without a gap or an overlap, and a damaged cursor is an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from feedflow.streaming.runner import BatchWriter

SCAN_BUDGET = 100
# A scan of recorded responses takes this many runs at a time, or more, so that it ends after ``SCAN_BATCHES`` batches.
SCAN_RUNS, SCAN_BATCHES = 10_000, 4
# Ids of a span that are listed at a time.
PIECE = 10_000


@dataclass
class Span(InputPartition):
    """Ids from ``high`` down to ``low``; runs of ``budget`` ids are numbered from ``start``."""

    start: int
    budget: int
    high: int
    low: int


class IdScanReader(DataSourceStreamReader):
    """Offsets are ``{"start": s, "cursor": c}``: run 0 begins at ``s``, and ``c`` is the next id."""

    def __init__(self, options: dict[str, str]):
        self.start, self.lowest = int(options["start"]), int(options["lowest"])
        self.budget, self.runs = int(options["budget"]), int(options["runs"])
        if self.budget < 1 or self.runs < 1:
            raise ValueError("a scan needs at least one id a run and one run a batch")
        self.planned: dict | None = None

    def initialOffset(self) -> dict:
        return {"start": self.start, "cursor": self.start}

    def latestOffset(self) -> dict:
        at = self.planned or self.initialOffset()
        done = (at["start"] - at["cursor"]) // self.budget
        cursor = at["start"] - (done + self.runs) * self.budget
        self.planned = {**at, "cursor": max(cursor, min(at["cursor"], self.lowest - 1))}
        return self.planned

    def partitions(self, start: dict, end: dict) -> list[Span]:
        # A restarted query first plans its last batch again; the scan goes on from there.
        self.planned = self.planned or end
        if start["cursor"] <= end["cursor"]:
            return []
        return [Span(start["start"], self.budget, start["cursor"], end["cursor"] + 1)]

    def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist([{"start": partition.start, "budget": partition.budget,
                                           "high_id": partition.high, "low_id": partition.low}])


class IdScan(DataSource):
    @classmethod
    def name(cls) -> str:
        return "id_scan"

    def schema(self) -> str:
        return "start bigint, budget bigint, high_id bigint, low_id bigint"

    def streamReader(self, schema) -> IdScanReader:
        return IdScanReader(self.options)


def run_of(account_id: Column, start: Column | int, budget: Column | int) -> Column:
    """The run that an id falls in when runs of ``budget`` ids count down from ``start``."""
    start, budget = (x if isinstance(x, Column) else F.lit(x) for x in (start, budget))
    return F.call_function("div", start - account_id, budget)


def ids_of(spans: DataFrame) -> DataFrame:
    """Every id of the spans with its run: ``run, account_id``."""
    pieces = spans.select("start", "budget", "low_id", F.explode(F.sequence("high_id", "low_id", F.lit(-PIECE).cast("bigint"))).alias("high_id"))
    low = F.greatest("low_id", F.col("high_id") - (PIECE - 1))
    ids = pieces.select("start", "budget", F.explode(F.sequence("high_id", low, F.lit(-1).cast("bigint"))).alias("account_id"))
    return ids.select(run_of(F.col("account_id"), F.col("start"), F.col("budget")).alias("run"), "account_id")


def ends_of(spans: DataFrame) -> tuple[int, int]:
    """The lowest and the highest id of a batch of spans."""
    return tuple(spans.agg(F.min("low_id"), F.max("high_id")).first())


def scan_ids(spark: SparkSession, start: int, lowest: int, budget: int = SCAN_BUDGET, runs: int = 1) -> DataFrame:
    """A stream of ``run, account_id`` from ``start`` down to ``lowest``: ``runs`` runs of ``budget`` ids a trigger."""
    return ids_of(scan_spans(spark, start, lowest, budget, runs))


def scan_spans(spark: SparkSession, start: int, lowest: int, budget: int = SCAN_BUDGET, runs: int = 1) -> DataFrame:
    """As ``scan_ids``, with a row per span of ids: ``high_id`` and ``low_id``, and the ``start`` and ``budget`` of their runs."""
    spark.dataSource.register(IdScan)
    return spark.readStream.format("id_scan").options(start=start, lowest=lowest, budget=budget, runs=runs).load()


def runs_per_batch(start: int, lowest: int, budget: int = SCAN_BUDGET) -> int:
    """Runs to take at a time from recorded responses: each batch reads them, so there are few batches."""
    return max(SCAN_RUNS, -(-(start - lowest + 1) // (budget * SCAN_BATCHES)))


def run_scan(ids: DataFrame, handle: BatchWriter, checkpoint: str, every: str = "0 seconds", to_end: bool = True) -> None:
    """Hands each batch of a scan's ids or spans to ``handle``: the next one only, or with ``to_end`` all that are left.

    The cursor in ``checkpoint`` passes a batch once ``handle`` has returned.
    """
    stream = ids.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if not to_end:
        stream.trigger(availableNow=True).start().awaitTermination()
        return
    query = stream.trigger(processingTime=every).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
