"""Topic sinks: JSON records, unkeyed or keyed, to Kafka or to an offline topic folder.

``publish`` sends records and tells what became of each. The tasks that send
write the outcomes beside the topic, in the same job, so neither the topic is
read back nor does any record pass the driver, and a task that is run again
replaces its outcomes. ``write`` only sends.

The offline folder holds the Kafka record columns. A keyed record's partition
comes from the hash that topic producers use, so records keep their place when
a job moves to Kafka.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.functions.keys import murmur2
from feedflow.schemas import TOPIC_RECORD
from feedflow.session import run_dir
from feedflow.sinks.tables import BATCH_COLUMN
from feedflow.sources.topic import read_topic

# Offsets of one write: the batch number in the high bits, a row id below.
_OFFSET_BATCH_SHIFT = 50
RECORD = T.StructType([T.StructField(f.name, T.StringType() if f.name == "value" else f.dataType) for f in TOPIC_RECORD]
                      + [T.StructField("error", T.StringType())])
# What a broker takes by default, and what a record needs beside its key and value.
LARGEST_RECORD, RECORD_OVERHEAD = 1_048_588, 70


def kafka_producer(servers: str, options: dict[str, str]) -> Callable[[], Any]:
    """Makes a producer of the ``confluent_kafka`` package in each task; it must be installed on the executors."""
    def make() -> Any:
        from confluent_kafka import Producer

        return Producer({"bootstrap.servers": servers, **{k.removeprefix("kafka."): v for k, v in options.items()}})

    return make


def send(batches: Iterator[pa.RecordBatch], topic: str, make_producer: Callable[[], Any]) -> Iterator[pa.RecordBatch]:
    """Sends each row's ``key`` and ``value`` and puts the broker's answer in their place.

    An error of one record never stops the others.
    """
    producer = make_producer()
    for batch in batches:
        answers: list[tuple] = [(None, None, "no answer")] * batch.num_rows

        def told(i: int, answers: list = answers) -> Callable:
            def answer(error: Any, message: Any) -> None:
                answers[i] = (None, None, str(error)) if error else (message.partition(), message.offset(), None)
            return answer

        for i, (key, value) in enumerate(zip(batch["key"].to_pylist(), batch["value"].to_pylist(), strict=True)):
            if value is None:
                answers[i] = (None, None, "value is null")
                continue
            for attempt in range(2):
                try:
                    producer.produce(topic, key=key, value=value.encode(), on_delivery=told(i))
                    break
                except BufferError:  # the producer's queue is full
                    producer.flush()
                except Exception as e:
                    answers[i] = (None, None, f"{type(e).__name__}: {e}")
                    break
        producer.flush()
        partition, offset, error = zip(*answers) if answers else ((), (), ())
        sent = {"partition": pa.array(partition, pa.int32()), "offset": pa.array(offset, pa.int64()), "error": pa.array(error, pa.string())}
        columns = {n: batch[n] for n in batch.schema.names if n != "value"} | sent
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


@dataclass
class TopicSink:
    """The topic on ``servers``, or, without them, in ``folder``.

    ``options`` are the producer's settings (acks, batching, compression).
    ``make_producer`` replaces the producer made from these.
    """

    topic: str
    folder: str | None = None
    servers: str | None = None
    partitions: int = 6
    options: dict[str, str] = field(default_factory=dict)
    make_producer: Callable[[], Any] | None = None

    @property
    def path(self) -> str:
        if self.folder is None:
            raise ValueError("an offline topic needs a folder")
        return f"{self.folder.rstrip('/')}/{self.topic}"

    def _records(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The topic records that rows with a ``key`` and ``value`` become, the refused ones with their error."""
        place = F.coalesce(murmur2(F.col("key")), F.spark_partition_id())
        size = F.octet_length("value") + F.coalesce(F.octet_length("key"), F.lit(0)) + RECORD_OVERHEAD
        error = F.when(F.col("value").isNull(), "value is null").when(size > LARGEST_RECORD, "record too large")
        offset = F.lit(batch_id).cast("long") * F.lit(1 << _OFFSET_BATCH_SHIFT) + F.monotonically_increasing_id()
        return rows.select(
            "*", F.lit(self.topic).alias("topic"), F.pmod(place, F.lit(self.partitions)).cast("int").alias("partition"),
            offset.alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), error.alias("error"))

    def publish(self, messages: DataFrame, key: Column | None, value: Column, batch_id: int = 0) -> DataFrame:
        """Sends a record per row, and returns the rows with ``key``, ``topic``, ``partition``, ``offset`` and ``error``.

        ``error`` is null for a delivered record; a refused one has no partition or
        offset. Publishing a batch again replaces it offline; a live topic gets it twice.
        """
        spark = messages.sparkSession
        own = [c for c in messages.columns if c not in RECORD.names]
        k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
        rows = messages.select(*own, k.alias("key"), value.cast("string").alias("value"))
        if self.make_producer or self.servers:
            make, topic = self.make_producer or kafka_producer(self.servers, self.options), self.topic
            schema = T.StructType([f for f in rows.schema if f.name != "value"]
                                  + [RECORD[c] for c in ("partition", "offset", "error")])
            sent = rows.mapInArrow(lambda batches: send(batches, topic, make), schema).withColumn("topic", F.lit(topic))
            path = f"{self.folder or run_dir(spark, 'deliveries')}/{topic}-outcomes/{BATCH_COLUMN}={batch_id}"
        else:
            sent, path = self._records(rows, batch_id), f"{self.path}/{BATCH_COLUMN}={batch_id}"
        sent.write.mode("overwrite").parquet(path)
        landed = F.col("error").isNull()
        return spark.read.parquet(path).select(*own, "key", "topic", F.when(landed, F.col("partition")).alias("partition"),
                                               F.when(landed, F.col("offset")).alias("offset"), "error")

    def write(self, df: DataFrame, key: Column | None, value: Column, batch_id: int = 0) -> None:
        """Sends a record per row; rows whose value is null are left out."""
        if not self.servers or self.make_producer:
            self.publish(df, key, value, batch_id)
            return
        k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
        w = (df.select(k.alias("key"), value.cast("string").alias("value")).filter(F.col("value").isNotNull())
             .write.format("kafka").option("kafka.bootstrap.servers", self.servers).option("topic", self.topic))
        for name, v in self.options.items():
            w = w.option(name if name.startswith("kafka.") else f"kafka.{name}", v)
        w.save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record of the topic."""
        if self.servers:
            return read_topic(spark, self.topic, servers=self.servers, stream=False)
        return spark.read.schema(RECORD).parquet(self.path).filter(F.col("error").isNull()).drop("error", BATCH_COLUMN)
