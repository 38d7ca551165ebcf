"""Jobs over whole topics: refilling them, planning their partitions and setting bad records aside.

A broker keeps records for minutes only, so topics are refilled from recorded
responses, and records that no consumer can use are kept in a table of their own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.functions import json as J
from feedflow.functions.keys import key_text, murmur2
from feedflow.plans import activity, news, players, prices, profiles
from feedflow.session import run_dir
from feedflow.sinks.tables import TableSink
from feedflow.sinks.topic import TopicSink
from feedflow.sources.scan import runs_per_batch
from feedflow.sources.tables import read_table
from feedflow.sources.topic import read_topic
from feedflow.streaming.runner import StreamSpec, run_all


class TopicRebuild:
    """Publishes what six jobs make of the recorded responses, each to its own topic.

    Everything lies in the folder ``work``. A job that runs again replaces what it
    sent; the two that scan ids go on at their cursors. So a rebuild that was stopped
    can be started again, and no record is lost or repeated. On a live broker
    (``servers``), jobs that run again send their records again.
    """

    def __init__(self, spark: SparkSession, root: str, work: str, servers: str | None = None):
        self.spark, self.root, self.work, self.servers = spark, root, work, servers

    def sink(self, topic: str) -> TopicSink:
        return TopicSink(topic, folder=f"{self.work}/topics", servers=self.servers)

    def messages(self) -> dict[str, tuple[DataFrame, str | None]]:
        """Per topic that is published in one go: the messages, with a ``value``, and the column of their key."""
        spark, root = self.spark, self.root
        snapshots = profiles.profile_snapshot(spark, root)
        return {
            "coin_prices": (prices.tick_messages(prices.ticks_of(read_table(spark, root, "ticker_polls"))), None),
            "player_counts": (players.count_messages(players.player_counts(spark, root)), "key"),
            "game_news": (news.news_messages(news.news_ingest(spark, root)), None),
            # A players array may hold JSON null.
            "profile_snapshots": (snapshots.withColumn("value", F.coalesce("profile", F.lit("null"))), None),
        }

    def failed_runs(self) -> DataFrame:
        """The runs and responses that publish nothing, with the job and the reason."""
        spark, root = self.spark, self.root
        failed = {"game_news": news.news_ingest_failures, "player_counts": players.player_count_failed_runs,
                  "profile_snapshots": profiles.profile_snapshot_failed_runs, "recent_games": activity.recent_games_failed_runs}
        frames = [f(spark, root).withColumn("topic", F.lit(t)) for t, f in failed.items()]
        columns = ("topic", "run_id", "request_id", "reason")
        out = frames[0].withColumn("run_id", F.lit(None).cast("bigint")).select(*columns)
        for frame in frames[1:]:
            out = out.unionByName(frame.select(*columns))
        return out

    def crawl_profiles(self) -> None:
        crawl = profiles.recorded_crawl(self.spark, self.root, f"{self.work}/crawl", sink=self.sink("profiles"))
        while crawl and crawl.advance():
            pass

    def scan_games(self) -> None:
        spark, root, work = self.spark, self.root, f"{self.work}/games"
        low, high = read_table(spark, root, "game_probes").agg(F.min("account_id"), F.max("account_id")).first()
        if low is not None:
            games = activity.recorded_games(spark, root, work)
            activity.publish_recent_games(spark, games, self.sink("recent_games"), work, high, low, runs=runs_per_batch(high, low))

    def report_failures(self) -> None:
        self.failed_runs().write.mode("overwrite").parquet(f"{self.work}/failed_runs")

    def run(self) -> None:
        """Runs all jobs side by side, so that one with few tasks left leaves no core idle."""
        jobs = [partial(self.sink(topic).write, rows, key and F.col(key), F.col("value")) for topic, (rows, key) in self.messages().items()]
        jobs = [self.crawl_profiles, self.scan_games, *jobs, self.report_failures]
        with ThreadPoolExecutor(len(jobs)) as pool:
            for job in [pool.submit(inheritable_thread_target(self.spark)(job)) for job in jobs]:
                job.result()

    def records(self) -> DataFrame:
        """All records of all topics."""
        topics = [*self.messages(), "profiles", "recent_games"]
        frames = [self.sink(t).read(self.spark).select("topic", "key") for t in topics]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


def topic_rebuild(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Refills all topics from the recorded responses and counts the records of each topic and key."""
    rebuild = TopicRebuild(spark, root, work or run_dir(spark, "topic-rebuild"))
    rebuild.run()
    return rebuild.records().groupBy("topic", key_text(F.col("key")).alias("key")).agg(F.count(F.lit(1)).alias("records"))


def topic_partition_plan(spark: SparkSession, root: str, sizes: tuple[int, ...] = (6, 12, 24)) -> DataFrame:
    """How keys, records and bytes of the recently-played topic would spread over each number of partitions
    in ``sizes`` when placed by their hash, and how many records would change place.

    Records are first counted per key and present partition, so a hot key is a few
    rows and each key is hashed once. Records without a key are left out.
    """
    topic = activity.ACTIVITY_TOPIC_TABLE
    records = read_table(spark, root, topic).filter(F.col("key").isNotNull())
    held = records.groupBy("key", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"))
    keys = held.groupBy("key").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"),
                                   F.collect_list(F.struct("partition", "records")).alias("now"))
    placed = keys.withColumn("hash", murmur2(F.col("key"))).withColumn("partitions", F.explode(F.array(*map(F.lit, sizes))))
    placed = placed.withColumn("place", (F.col("hash") % F.col("partitions")).cast("int"))
    stays = F.aggregate("now", F.lit(0).cast("bigint"), lambda n, at: n + F.when(at["partition"] == F.col("place"), at["records"]).otherwise(0))
    load = placed.groupBy("partitions", "place").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("records").alias("records"), F.sum("bytes").alias("value_bytes"),
        F.sum(F.col("records") - stays).alias("moved"))
    every = spark.createDataFrame([(n, p) for n in sizes for p in range(n)], "partitions int, place int")
    return every.join(load, ["partitions", "place"], "left").fillna(0).withColumnRenamed("place", "partition")


def unusable(value: Column, shape: Column, parsed: Column) -> Column:
    """Why no consumer can use a record, or null; ``parsed`` is its value as a variant, and ``shape`` tests that."""
    return (F.when(F.coalesce(F.octet_length(value), F.lit(0)) == 0, "no value").when(parsed.isNull(), "not JSON")
            .when(~J.kind(parsed).startswith("OBJECT"), "not an object").when(~F.coalesce(shape, F.lit(False)), "wrong shape"))


def is_news(v: Column) -> Column:
    """An envelope with a list of items, or a single flat item."""
    items = J.get(v, "$.newsitems")
    return J.as_array(items).isNotNull() | (items.isNull() & J.get(v, "$.gid").isNotNull())


def is_activity(v: Column) -> Column:
    return J.is_int(J.get(v, "$.appid")) & J.is_int(J.get(v, "$.account_id"))


DEAD_LETTERS = T.StructType([T.StructField(c, t) for c, t in (
    ("topic", T.StringType()), ("partition", T.IntegerType()), ("offset", T.LongType()), ("timestamp", T.TimestampType()),
    ("reason", T.StringType()), ("value", T.BinaryType()), ("key", T.BinaryType()), ("timestampType", T.IntegerType()))])


def topic_dead_letters(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams both topics and keeps the records that no consumer can use, whole, with the reason.

    Each topic has its own query and checkpoint. With the same ``work`` folder the job
    resumes where it stopped, and a batch done again replaces itself.
    """
    work = work or run_dir(spark, "dead-letters")
    sinks, specs = [], []
    for topic, table, shape in ((news.NEWS_TOPIC, news.NEWS_TOPIC_TABLE, is_news),
                                (activity.ACTIVITY_TOPIC, activity.ACTIVITY_TOPIC_TABLE, is_activity)):
        records = read_topic(spark, topic, root=root, table=table, max_files_per_trigger=max_files_per_trigger)
        parsed = records.withColumn("v", J.parse(J.decode_text("value")))
        bad = parsed.withColumn("reason", unusable(F.col("value"), shape(F.col("v")), F.col("v"))).filter(F.col("reason").isNotNull())
        sinks.append(TableSink(topic, folder=f"{work}/dead-letters", idempotent=True))
        specs.append(StreamSpec(f"{topic}_dead_letters", bad.select(*DEAD_LETTERS.names), sinks[-1].write_batch, f"{work}/checkpoints/{topic}"))
    run_all(spark, specs)
    news_letters, activity_letters = (s.read(spark, DEAD_LETTERS) for s in sinks)
    return news_letters.unionByName(activity_letters).select("topic", "partition", "offset", "timestamp", "reason", "value")
