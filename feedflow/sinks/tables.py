"""Relational table sinks: JDBC, with a Parquet folder as the offline backend.

Both take whole micro-batches through ``foreachBatch``.  Appends are plain by
default, so a replayed batch is written again, which is what a JDBC append
does; ``idempotent=True``, for folders only, writes each batch under its batch
id and replaces it on replay, so every row lands exactly once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.sources.tables import read_landed

BATCH_COLUMN = "batch_id"


@dataclass
class TableSink:
    """Append DataFrames to a table named ``table``.

    With ``jdbc_url`` rows go to that database (``properties`` hold the user,
    password and driver, and are never logged); otherwise to the Parquet
    folder ``<folder>/<table>``.
    """

    table: str
    folder: str | None = None
    jdbc_url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    idempotent: bool = False

    def __post_init__(self) -> None:
        if self.idempotent and self.jdbc_url:
            raise ValueError("a JDBC append cannot replace a replayed batch; leave idempotent off")

    @property
    def path(self) -> str:
        if self.folder is None:
            raise ValueError("an offline table needs a folder")
        return f"{self.folder.rstrip('/')}/{self.table}"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.jdbc_url:
            batch.write.jdbc(self.jdbc_url, self.table, mode="append", properties=self.properties)
            return
        if self.idempotent:
            batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")
        else:
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(BATCH_COLUMN).parquet(self.path)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Everything that landed (offline backend), without the batch column."""
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, self.table, properties=self.properties)
        df = spark.read.parquet(self.path) if schema is None else read_landed(spark.read.parquet, self.path)
        return spark.createDataFrame([], schema) if df is None else df.drop(BATCH_COLUMN)


def execute_jdbc(spark: SparkSession, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one DDL statement over JDBC from the driver (for example a CREATE TABLE)."""
    props = spark._jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


@dataclass
class DocumentTableSink:
    """A table ``(idx serial primary key, items JSON document)``.

    The table is created once if absent; each micro-batch appends one
    document per row, the row packed as a JSON object.  Over JDBC the
    database assigns ``idx``.  Offline, ``idx`` is assigned like a serial
    column: each batch continues after the highest number already issued
    (kept in a small sequence file per batch), and rows are numbered by
    partition offsets, so numbering needs no single-task sort.
    """

    table: str
    folder: str | None = None
    jdbc_url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    _created: bool = False

    def create_if_absent(self, spark: SparkSession) -> None:
        if self._created:
            return
        if self.jdbc_url:
            execute_jdbc(
                spark, self.jdbc_url,
                f"CREATE TABLE IF NOT EXISTS {self.table} (idx SERIAL PRIMARY KEY, items JSONB)",
                self.properties,
            )
        self._created = True

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.table}"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.create_if_absent(spark)
        docs = batch.select(F.to_json(F.struct(*batch.columns)).alias("items"))
        if self.jdbc_url:
            props = {"stringtype": "unspecified", **self.properties}
            docs.write.jdbc(self.jdbc_url, self.table, mode="append", properties=props)
            return
        docs = docs.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
        docs = docs.persist()
        counts = sorted((r["_pid"], r["n"]) for r in docs.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
        base = self._issued_before(spark, batch_id)
        starts, run = [], base
        for pid, n in counts:
            starts.append((pid, run))
            run += n
        offsets = spark.createDataFrame(starts, "_pid int, _start long")
        numbered = docs.join(F.broadcast(offsets), "_pid").select(
            (F.col("_start") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1).alias("idx"), "items"
        )
        numbered.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")
        self._record_issued(spark, batch_id, run)
        docs.unpersist()

    def _sequence_path(self) -> str:
        return f"{self.folder.rstrip('/')}/_{self.table}_sequence"

    def _issued_before(self, spark: SparkSession, batch_id: int) -> int:
        seq = read_landed(spark.read.json, self._sequence_path())
        if seq is None:
            return 0
        row = seq.filter(F.col("batch_id") < batch_id).agg(F.max("last_idx")).first()
        return int(row[0] or 0)

    def _record_issued(self, spark: SparkSession, batch_id: int, last_idx: int) -> None:
        rec = json.dumps({"batch_id": batch_id, "last_idx": last_idx})
        spark.createDataFrame([(rec,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self._sequence_path()}/b={batch_id}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(BATCH_COLUMN)
