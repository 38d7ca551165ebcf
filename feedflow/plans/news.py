"""News jobs: topic to search index and table, responses to topic messages, item tables.

Every public function taking ``(spark, root)`` reads the recorded tables
under ``root`` and returns a DataFrame; streaming jobs run to the end of the
available input and return what their sinks received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.functions.buckets import epoch_day
from feedflow.functions import json as J
from feedflow.operators import news as N
from feedflow.operators.responses import distinct_requests, latest_per_key, success_flag
from feedflow.schemas import NEWS_INDEX_COLUMNS, NEWS_MESSAGE_FIELDS
from feedflow.session import run_dir
from feedflow.sinks.search_index import SearchIndexSink
from feedflow.sinks.tables import DocumentTableSink, TableSink
from feedflow.sinks.topic import TopicSink
from feedflow.sources.tables import read_landed, read_table
from feedflow.sources.topic import read_topic
from feedflow.streaming.runner import StreamSpec, run_all

NEWS_TOPIC = "game_news"
NEWS_TOPIC_TABLE = "news_topic"

INDEX_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in ("appid", "feed_type", "item_appid") else T.StringType())
    for c in NEWS_INDEX_COLUMNS
])


def _topic(spark: SparkSession, root: str, stream: bool = True, servers: str | None = None, **kw) -> DataFrame:
    return read_topic(spark, NEWS_TOPIC, root=root, table=NEWS_TOPIC_TABLE, servers=servers, stream=stream, **kw)


# --------------------------------------------------------------------------
# Topic side: the news index job and its envelope-table branch.
# --------------------------------------------------------------------------

class NewsIndexJob:
    """The news consumer: one topic feeds a flat item index and an envelope table.

    Each branch is its own streaming query with its own checkpoint, so the
    two progress independently; both are started, then any ending one is
    awaited, and a failure of either ends the job.
    """

    def __init__(self, spark: SparkSession, root: str | None, work: str, *, servers: str | None = None,
                 zone: str = "UTC", idempotent_index: bool = False, jdbc_url: str | None = None,
                 jdbc_properties: dict[str, str] | None = None, es_nodes: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark, self.root, self.work, self.servers, self.zone = spark, root, work.rstrip("/"), servers, zone
        self.max_files = max_files_per_trigger
        self.index = SearchIndexSink(
            NEWS_TOPIC, folder=f"{self.work}/index", es_nodes=es_nodes,
            id_columns=("partition", "offset", "item_pos") if idempotent_index else (),
            doc_columns=tuple(NEWS_INDEX_COLUMNS),
        )
        self.table = TableSink(NEWS_TOPIC, folder=f"{self.work}/tables", jdbc_url=jdbc_url,
                               properties=jdbc_properties or {})

    def _envelopes(self) -> DataFrame:
        records = _topic(self.spark, self.root, servers=self.servers, max_files_per_trigger=self.max_files)
        return N.parse_envelopes(records, keep=("partition", "offset"))

    def index_spec(self) -> StreamSpec:
        rows = N.index_rows(self._envelopes(), self.zone, keep=("partition", "offset"))
        return StreamSpec("news_index", rows, self.index.write_batch, f"{self.work}/checkpoints/index")

    def table_spec(self) -> StreamSpec:
        rows = N.envelope_table_rows(self._envelopes())
        return StreamSpec("news_table", rows, self.table.write_batch, f"{self.work}/checkpoints/table")

    def run(self, branches: tuple[str, ...] = ("index", "table")) -> None:
        specs = {"index": self.index_spec, "table": self.table_spec}
        run_all(self.spark, [specs[b]() for b in branches])

    def index_documents(self) -> DataFrame:
        return self.index.read_documents(self.spark, INDEX_SCHEMA)

    def table_rows(self) -> DataFrame:
        return self.table.read(self.spark, T.StructType([T.StructField("appid", T.LongType()), T.StructField("newsitems", T.StringType())]))


def news_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the news topic into the flat item index (with the table branch beside it).

    One document per envelope item, date rendered ``yyyy/MM-dd HH:mm:ss`` UTC.
    """
    job = NewsIndexJob(spark, root, run_dir(spark, "news-index"))
    job.run()
    return job.index_documents()


def news_envelope_table(spark: SparkSession, root: str) -> DataFrame:
    """Stream every news topic record as one envelope row into the relational table."""
    job = NewsIndexJob(spark, root, run_dir(spark, "news-index"))
    job.run()
    return job.table_rows()


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Run both branches of the news job to the end and report rows per sink."""
    job = NewsIndexJob(spark, root, run_dir(spark, "news-fan-out"))
    job.run()
    idx = job.index.read(spark).select(F.lit("index").alias("sink"))
    tab = job.table_rows().select(F.lit("table").alias("sink"))
    counts = idx.unionByName(tab).groupBy("sink").agg(F.count(F.lit(1)).alias("rows"))
    sinks = spark.createDataFrame([("index",), ("table",)], "sink string")
    return sinks.join(counts, "sink", "left").select("sink", F.coalesce("rows", F.lit(0)).alias("rows"))


def search_index_sink(spark: SparkSession, root: str) -> DataFrame:
    """Documents the index branch appended: ``(index, doc)`` with no document id."""
    job = NewsIndexJob(spark, root, run_dir(spark, "news-search-index"))
    job.run(branches=("index",))
    return job.index.read(spark)


def checkpointed_append(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Index rows tagged with their record position, appended exactly once per item.

    The sink writes each micro-batch under its batch id and replaces it on a
    replay, so restarts between batches never add rows.
    """
    work = work or run_dir(spark, "news-append")
    sink = TableSink("news_items", folder=f"{work}/tables", idempotent=True)
    records = _topic(spark, root)
    rows = N.index_rows(N.parse_envelopes(records, keep=("partition", "offset")), keep=("partition", "offset"))
    rows = rows.select("partition", "offset", "item_pos", "gid", "title", "date")
    run_all(spark, [StreamSpec("news_append", rows, sink.write_batch, f"{work}/checkpoints/append")])
    return sink.read(spark)


def news_item_mode_index(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Index flat six-field messages (as the ingest job publishes them) into the item index."""
    work = work or run_dir(spark, "news-item-mode")
    sink = SearchIndexSink(NEWS_TOPIC, folder=f"{work}/index")
    rows = N.item_mode_rows(_topic(spark, root))
    run_all(spark, [StreamSpec("news_item_mode", rows, sink.write_batch, f"{work}/checkpoints/index")])
    return sink.read_documents(spark, INDEX_SCHEMA)


def news_document_table(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each parsed envelope as one JSON document under a table-assigned serial ``idx``."""
    work = work or run_dir(spark, "news-documents")
    sink = DocumentTableSink(NEWS_TOPIC, folder=f"{work}/tables")
    rows = N.parse_envelopes(_topic(spark, root), keep=())
    run_all(spark, [StreamSpec("news_documents", rows, sink.write_batch, f"{work}/checkpoints/documents")])
    return sink.read(spark)


def topic_source(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every news topic record with key and value decoded as text, streamed from the start."""
    from feedflow.sources.topic import decoded_records

    work = work or run_dir(spark, "news-topic-source")
    sink = TableSink("records", folder=f"{work}/tables", idempotent=True)
    run_all(spark, [StreamSpec("news_records", decoded_records(_topic(spark, root)), sink.write_batch, f"{work}/checkpoints/records")])
    return sink.read(spark)


def flatten_struct(spark: SparkSession, root: str) -> DataFrame:
    """Batch: item fields beside the envelope appid; inner appid as item_appid, date as epoch seconds."""
    env = N.parse_envelopes(_topic(spark, root, stream=False), keep=())
    items = N.flatten_items(N.explode_items(env, "newsitems", pos="item_pos"))
    return items.drop("item_pos")


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Batch: envelope appid and item count per record; anything unparseable gives nulls."""
    env = N.parse_envelopes(_topic(spark, root, stream=False), keep=("partition", "offset"))
    return env.select("partition", "offset", "appid", F.size("newsitems").alias("items")).select(
        "partition", "offset", "appid", F.when(F.col("items") >= 0, F.col("items")).alias("items"))


def news_dedup_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each news item once, first occurrence winning, with state kept across restarts."""
    from feedflow.streaming.dedup import first_occurrence_stream

    records = _topic(spark, root)
    env = N.parse_envelopes(records, keep=("partition", "offset", "timestamp"))
    items = N.explode_items(env, "newsitems", pos="item_pos").filter(F.col("item.gid").isNotNull())
    items = items.select(
        F.col("item.gid").alias("gid"), "timestamp", "partition", "offset", "item_pos",
        F.col("item.appid").alias("item_appid"), F.col("item.title").alias("title"), F.col("item.date").alias("date"),
    )
    out = first_occurrence_stream(spark, items, keys=["gid"], order=["timestamp", "partition", "offset", "item_pos"],
                                  work=work or run_dir(spark, "news-dedup"))
    return out.select("gid", "item_appid", "title", "date", "partition", "offset")


# --------------------------------------------------------------------------
# Response side: fetched news bodies to messages and item tables.
# --------------------------------------------------------------------------

def _responses(spark: SparkSession, root: str, status: int | None = None) -> DataFrame:
    """News responses, one per request id; with ``status`` only those, filtered at the scan."""
    df = read_table(spark, root, "news_responses")
    if status is not None:
        df = df.filter(F.col("status") == status)
    return distinct_requests(df)


def news_source(spark: SparkSession, root: str) -> DataFrame:
    """Items of every usable news response, each kept whole as JSON text."""
    df = N.response_items(_responses(spark, root)).filter(F.col("reason").isNull())
    items = N.explode_items(df.select("request_id", "appid", "items"), "items", pos="item_pos")
    return items.select(
        "request_id", "appid", F.col("item_pos").cast("int"),
        J.scalar_text(J.get(F.col("item"), "$.gid")).alias("gid"), J.text_of(F.col("item")).alias("item"),
    )


def news_source_failures(spark: SparkSession, root: str) -> DataFrame:
    """Responses the news source rejects, with the reason."""
    df = N.response_items(_responses(spark, root)).filter(F.col("reason").isNotNull())
    return df.select("request_id", "appid", "status", "reason")


def _ingest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(messages, failed runs) of the ingest job over the recorded responses."""
    df = N.response_items(_responses(spark, root))
    items = N.explode_items(df.filter(F.col("reason").isNull()).select("request_id", "appid", "items"), "items", pos="item_pos")
    # The first required field, in message order, that an item lacks.
    lacking = F.coalesce(*[F.when(J.get(F.col("item"), f"$.{n}").isNull(), n) for n in NEWS_MESSAGE_FIELDS])
    items = items.withColumn("field", lacking)
    bad_items = items.filter(F.col("field").isNotNull()).groupBy("request_id").agg(
        F.min(F.struct(F.col("item_pos").cast("int").alias("item_pos"), "field")).alias("first"))
    failed = df.join(bad_items, "request_id", "left").filter(F.col("reason").isNotNull() | F.col("first").isNotNull()).select(
        "request_id", "appid", "status", F.coalesce("reason", F.lit("missing field")).alias("reason"), "first.*")
    good = items.join(bad_items, "request_id", "left_anti")
    msgs = good.select("request_id", "appid", F.col("item_pos").cast("int"), *N.required_fields(F.col("item")))
    return msgs, failed


def news_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Six-field news messages per response; a response with an incomplete item fails whole."""
    return _ingest(spark, root)[0]


def news_ingest_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed ingest runs with their reason (no secret is ever part of a reason)."""
    return _ingest(spark, root)[1]


def news_messages(msgs: DataFrame) -> DataFrame:
    """Message values: exactly the six fields as JSON, nulls written as JSON null."""
    return msgs.select("request_id", "item_pos", "gid",
                       J.to_json_keep_nulls(F.struct(*[F.col(c) for c in NEWS_MESSAGE_FIELDS])).alias("value"))


def serialize_records(spark: SparkSession, root: str) -> DataFrame:
    """The ingest job's messages as JSON text keeping null fields."""
    return news_messages(news_ingest(spark, root))


def publish_news(spark: SparkSession, root: str, sink: TopicSink) -> DataFrame:
    """Run the ingest job and publish each message unkeyed to the news topic; returns what became of each."""
    msgs = news_messages(news_ingest(spark, root))
    return sink.publish(msgs, None, F.col("value"))


def project_required(spark: SparkSession, root: str) -> DataFrame:
    """Items cut to the six required fields, naming the required keys each lacks."""
    df = _responses(spark, root, status=200)
    items = N.explode_items(N.response_items(df).select("request_id", "items"), "items", pos="item_pos")
    return items.select("request_id", F.col("item_pos").cast("int"), *N.required_fields(F.col("item")),
                        N.missing_required(F.col("item")).alias("missing"))


def require_success(spark: SparkSession, root: str) -> DataFrame:
    """Each news response marked usable or as an error that fails its run, by status."""
    df = _responses(spark, root)
    return df.select("request_id", "status", success_flag(F.col("status")).alias("ok"))


def raw_snapshot_landing(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land whole news responses once, unfiltered, in a Parquet folder for replay.

    Landing again merges by request id, so the same responses add no rows.
    """
    target = folder or f"{run_dir(spark, 'news-raw')}/news_responses"
    df = _responses(spark, root).select(
        "request_id", "appid", "polled_at", "status", "body", "error", J.is_json(F.col("body")).alias("body_json"))
    land_once(spark, df, target, "request_id")
    return spark.read.parquet(target)


def land_once(spark: SparkSession, df: DataFrame, target: str, key: str) -> None:
    """Append only rows whose key is not yet in the landed folder."""
    landed = read_landed(spark.read.parquet, target)
    new = df if landed is None else df.join(landed.select(key), key, "left_anti")
    new.write.mode("append").parquet(target)


def _item_sightings(spark: SparkSession, root: str) -> DataFrame:
    """(gid, item fields, response polled_at, request_id, item_pos) for every item of a readable response."""
    # Copies of a response change no item row, so whole bodies need no dedup.
    df = read_table(spark, root, "news_responses").filter(F.col("status") == 200)
    # Exploding drops responses without an items array; a filter on the parsed
    # array would be pushed below the parse and parse every body twice.
    items = N.explode_items(N.response_items(df).select("request_id", "polled_at", "items"), "items", pos="item_pos")
    it = F.col("item")
    return items.select(
        J.scalar_text(J.get(it, "$.gid")).alias("gid"),
        J.as_int(J.get(it, "$.appid")).alias("appid"),
        J.text_value(J.get(it, "$.title")).alias("title"),
        J.text_value(J.get(it, "$.url")).alias("url"),
        J.as_int(J.get(it, "$.date")).alias("date"),
        "polled_at", "request_id", "item_pos",
    ).filter(F.col("gid").isNotNull())


def item_rows(sightings: DataFrame) -> DataFrame:
    """Sightings to item-table rows: fields from the latest response holding the item
    (polled_at, then request_id; its first occurrence there), first and last sighting,
    the number of distinct responses, and the latest one's ``request_id``."""
    s = sightings.withColumn("_rank", F.struct("polled_at", "request_id", (-F.col("item_pos")).alias("neg_pos")))
    return s.groupBy("gid").agg(
        F.max_by(F.struct("appid", "title", "url", "date"), F.col("_rank")).alias("cur"),
        F.min("polled_at").alias("first_seen_at"),
        F.max("polled_at").alias("last_seen_at"),
        F.count_distinct("request_id").alias("responses"),
        F.max("_rank").alias("latest"),
    ).select("gid", "cur.appid", "cur.title", "cur.url", "cur.date", "first_seen_at", "last_seen_at", "responses", "latest.request_id")


def merge_item_table(current: DataFrame, sightings: DataFrame, merged: DataFrame) -> DataFrame:
    """Merge a batch of item sightings, late ones included, into the item table keyed by gid.

    ``merged`` holds the ``request_id`` of every response already in the table.
    Sightings of others count whatever their time: the newer side gives an
    item's fields, the first and last sighting widen, and responses add up.
    Of two responses at one time the one with the higher ``request_id`` is newer;
    an item stored without one gives way. Merging a batch again changes nothing.
    """
    if "request_id" not in current.columns:
        current = current.withColumn("request_id", F.lit(None).cast("bigint"))
    new = item_rows(sightings.join(merged.select("request_id").distinct(), "request_id", "left_anti"))
    c, n = current.alias("c"), new.alias("n")
    take_new = F.struct("n.last_seen_at", "n.request_id") > F.struct("c.last_seen_at", "c.request_id")
    fields = {f: F.when(take_new, F.col(f"n.{f}")).otherwise(F.col(f"c.{f}")).alias(f) for f in ("appid", "title", "url", "date", "request_id")}
    latest = fields.pop("request_id")
    return c.join(n, "gid", "full_outer").select(
        "gid", *fields.values(),
        F.least("c.first_seen_at", "n.first_seen_at").alias("first_seen_at"),
        F.greatest("c.last_seen_at", "n.last_seen_at").alias("last_seen_at"),
        (F.coalesce("c.responses", F.lit(0)) + F.coalesce("n.responses", F.lit(0))).alias("responses"), latest,
    )


def news_item_latest(spark: SparkSession, root: str, current: DataFrame | None = None,
                     merged: DataFrame | None = None, keep_request: bool = False) -> DataFrame:
    """The current item table: every readable response's items merged into ``current``,
    which holds the responses whose ids are in ``merged`` (an empty table when not given).

    A table that is to be merged into keeps the ``request_id`` behind each row
    (``keep_request``), so that responses at one time merge alike in any order."""
    sightings = _item_sightings(spark, root)
    table = item_rows(sightings) if current is None else merge_item_table(current, sightings, merged)
    return table if keep_request else table.drop("request_id")


def news_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct news items per game and UTC publication day."""
    items = item_rows(_item_sightings(spark, root)).filter(F.col("appid").isNotNull() & F.col("date").isNotNull())
    day = epoch_day(F.col("date")).alias("day")
    return items.groupBy("appid", day).agg(F.count(F.lit(1)).alias("items"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per recorded table) stating what
# the item-table queries return; the tests compare the Spark jobs with it.
# --------------------------------------------------------------------------

LATEST_NEWS_ITEMS_SQL = """
WITH readable AS (
    SELECT request_id, polled_at, json_extract(doc, '$.appnews.newsitems[*]') AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM news_responses)
    WHERE status = 200 AND json_type(doc, '$.appnews.newsitems') = 'ARRAY'
),
sightings AS (
    SELECT request_id, polled_at, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM readable
),
fields AS (
    SELECT CASE WHEN json_type(item, '$.gid') = 'VARCHAR' THEN item ->> '$.gid' END AS gid,
           CASE WHEN json_type(item, '$.appid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item ->> '$.appid' AS BIGINT) END AS appid,
           CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item ->> '$.title'
                WHEN json_type(item, '$.title') <> 'NULL' THEN CAST(json_extract(item, '$.title') AS VARCHAR) END AS title,
           CASE WHEN json_type(item, '$.url') = 'VARCHAR' THEN item ->> '$.url'
                WHEN json_type(item, '$.url') <> 'NULL' THEN CAST(json_extract(item, '$.url') AS VARCHAR) END AS url,
           CASE WHEN json_type(item, '$.date') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item ->> '$.date' AS BIGINT) END AS date,
           request_id, polled_at, pos
    FROM sightings
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY gid ORDER BY polled_at DESC, request_id DESC, pos ASC) AS rn,
           min(polled_at) OVER (PARTITION BY gid) AS first_seen_at,
           max(polled_at) OVER (PARTITION BY gid) AS last_seen_at,
           count(DISTINCT request_id) OVER (PARTITION BY gid) AS responses
    FROM fields
    WHERE gid IS NOT NULL
)
SELECT gid, appid, title, url, date, first_seen_at, last_seen_at, responses
FROM ranked
WHERE rn = 1
"""

DAILY_NEWS_ITEM_COUNTS_SQL = f"""
WITH latest AS ({LATEST_NEWS_ITEMS_SQL})
SELECT appid, CAST(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS DATE) AS day, count(*) AS items
FROM latest
WHERE appid IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""

USABLE_RESPONSES_SQL = """
SELECT DISTINCT request_id, status, NOT COALESCE(status BETWEEN 400 AND 599, true) AS ok
FROM news_responses
"""

NEWS_ITEM_FIELDS_SQL = """
SELECT request_id, appid, CAST(item_pos AS INTEGER) AS item_pos, item,
       CASE WHEN json_type(item, '$.gid') = 'VARCHAR' THEN item ->> '$.gid'
            WHEN json_type(item, '$.gid') <> 'NULL' THEN CAST(json_extract(item, '$.gid') AS VARCHAR) END AS gid,
       CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item ->> '$.title'
            WHEN json_type(item, '$.title') <> 'NULL' THEN CAST(json_extract(item, '$.title') AS VARCHAR) END AS title,
       CASE WHEN json_type(item, '$.url') = 'VARCHAR' THEN item ->> '$.url'
            WHEN json_type(item, '$.url') <> 'NULL' THEN CAST(json_extract(item, '$.url') AS VARCHAR) END AS url,
       CASE WHEN json_type(item, '$.contents') = 'VARCHAR' THEN item ->> '$.contents'
            WHEN json_type(item, '$.contents') <> 'NULL' THEN CAST(json_extract(item, '$.contents') AS VARCHAR) END AS contents,
       CASE WHEN json_type(item, '$.feedlabel') = 'VARCHAR' THEN item ->> '$.feedlabel'
            WHEN json_type(item, '$.feedlabel') <> 'NULL' THEN CAST(json_extract(item, '$.feedlabel') AS VARCHAR) END AS feedlabel,
       CASE WHEN json_type(item, '$.date') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item ->> '$.date' AS BIGINT) END AS date,
       list_filter([CASE WHEN json_type(item, '$.contents') IS NULL THEN 'contents' END,
                    CASE WHEN json_type(item, '$.date') IS NULL THEN 'date' END,
                    CASE WHEN json_type(item, '$.feedlabel') IS NULL THEN 'feedlabel' END,
                    CASE WHEN json_type(item, '$.gid') IS NULL THEN 'gid' END,
                    CASE WHEN json_type(item, '$.title') IS NULL THEN 'title' END,
                    CASE WHEN json_type(item, '$.url') IS NULL THEN 'url' END], lambda x: x IS NOT NULL) AS missing
FROM (
    SELECT request_id, appid, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos
    FROM (
        SELECT request_id, appid, status, json_extract(doc, '$.appnews.newsitems[*]') AS items
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM news_responses)
        WHERE json_type(doc, '$.appnews.newsitems') = 'ARRAY' AND {status_rule}
    )
)
"""

NEWS_MESSAGES_SQL = f"""
WITH items AS ({NEWS_ITEM_FIELDS_SQL.format(status_rule="status IS NOT NULL AND NOT (status BETWEEN 400 AND 599)")})
SELECT request_id, appid, item_pos, gid, title, url, contents, feedlabel, date
FROM items
WHERE request_id NOT IN (SELECT request_id FROM items WHERE len(missing) > 0)
"""

REQUIRED_FIELDS_SQL = f"""
SELECT DISTINCT request_id, item_pos, gid, title, url, contents, feedlabel, date, missing
FROM ({NEWS_ITEM_FIELDS_SQL.format(status_rule="status = 200")})
"""
