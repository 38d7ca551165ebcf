"""Topic sources.

A topic is read either from Kafka (``servers`` given) or from its offline
backend: a Parquet table or folder holding the Kafka record columns
``key, value, topic, partition, offset, timestamp, timestampType``.
Both give the same DataFrame, so every transform runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.json import decode_text
from feedflow.sources.tables import read_table, stream_table


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    root: str | None = None,
    table: str | None = None,
    servers: str | None = None,
    stream: bool = True,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from its earliest offset.

    With ``servers`` the Kafka source is used and ``options`` pass through
    (for example ``kafka.security.protocol``); offsets are tracked by the
    query checkpoint.  Otherwise ``<root>/<table>.parquet`` is the topic's
    offline backend, read as a file stream whose checkpoint records the files
    already read.
    """
    if servers:
        reader = spark.readStream if stream else spark.read
        r = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("subscribe", topic).option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            r = r.option(k, v)
        return r.load()
    if root is None:
        raise ValueError("give servers for Kafka or root for the offline topic backend")
    name = table or topic
    df = stream_table(spark, root, name, max_files_per_trigger) if stream else read_table(spark, root, name)
    return df.filter(F.col("topic") == topic)


def decoded_records(records: DataFrame) -> DataFrame:
    """Every record with key and value decoded as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        decode_text("key").alias("key_text"), decode_text("value").alias("value_text"),
    )
