"""Requests and responses across every feed: keys, URLs, fetching, polling and the response log.

The polling jobs turn a table of requests (one row per game, account id or
symbol) into recorded responses ``(request columns, status, body, error,
polled_at)``.  Fetching runs on the executors (see ``sources.http``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions.buckets import utc_day, utc_floor
from feedflow.functions.keys import fill_template, form_encode
from feedflow.session import run_dir
from feedflow.sinks.tables import TableSink
from feedflow.sources.http import Fetcher
from feedflow.sources.tables import read_table

# Default request templates; an API key is never part of a template.
ID_TEMPLATE = "https://api.example.com/news/v2/?appid={id}"
NAME_TEMPLATE = "https://api.example.com/search?q={name}"

# Recorded response tables, and the column naming each request in them.
RESPONSE_TABLES = {
    "count_polls": "request_id",
    "ticker_polls": "poll_id",
    "news_responses": "request_id",
    "profile_probes": "request_id",
    "game_probes": "request_id",
}

FETCH_SCHEMA = ("request_id bigint, url string, status int, body string, error string, "
                "fetched_at timestamp, elapsed_ms bigint, attempts int")


def message_key(spark: SparkSession, root: str) -> DataFrame:
    """Per game: its title and its appid as UTF-8 key bytes that decode back exactly."""
    from feedflow.functions.keys import message_key as key_bytes

    return read_table(spark, root, "game_titles").select(
        "appid", key_bytes(F.col("title")).alias("name_key"), key_bytes(F.col("appid")).alias("id_key"))


def request_urls(spark: SparkSession, root: str, id_template: str = ID_TEMPLATE,
                 name_template: str = NAME_TEMPLATE) -> DataFrame:
    """Per game: the id URL and the name URL (title form-encoded), no secret in either."""
    g = read_table(spark, root, "game_titles")
    return g.select(
        "appid",
        fill_template(id_template, id=F.col("appid").cast("string")).alias("id_url"),
        fill_template(name_template, name=form_encode(F.col("title"))).alias("name_url"),
    )


def response_log_union(spark: SparkSession, root: str) -> DataFrame:
    """Player-count, profile and recently-played responses as one log, matched by column name.

    A plain ``unionByName``: no shuffle, repeated rows kept, absent columns null.
    """
    cols = ["feed", "request_id", "run_id", "appid", "account_id", "run_started_at", "polled_at", "status", "body", "error"]
    frames = [read_table(spark, root, t).withColumn("feed", F.lit(t)) for t in ("count_polls", "profile_probes", "game_probes")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*cols)


def response_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per feed, UTC day and status (a missing response is its own status).

    Each table is reduced to distinct (day, status, request) with a partial
    aggregate before the tables meet, then counted per group.
    """
    parts = []
    for table, key in RESPONSE_TABLES.items():
        t = read_table(spark, root, table)
        parts.append(t.select(F.lit(table).alias("feed"), utc_day(F.col("polled_at")).alias("day"),
                              "status", F.col(key).alias("request_id")).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "day", "status").agg(F.count(F.lit(1)).alias("responses"))


def fetch(requests: DataFrame, per_second: float | None = None, parts: int = 8, **options) -> DataFrame:
    """One GET per ``(request_id, url)`` row, run by tasks: status, body, error and time.

    Network errors and HTTP errors become rows (status null or the HTTP code,
    with the error text); nothing is raised, so one bad request never stops
    the rest. Each host's requests are split over ``parts`` parts and sent at no
    more than ``per_second`` altogether. ``options`` are those of ``Fetcher``.
    """
    fetcher = Fetcher(rate=per_second and per_second / parts, **options)
    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")).alias("host")
    split = requests.select("request_id", "url", host, F.pmod(F.xxhash64("request_id", "url"), F.lit(parts)).alias("part"))
    tasks = max(parts, requests.sparkSession.sparkContext.defaultParallelism)
    return split.repartition(tasks, "host", "part").mapInPandas(fetcher, FETCH_SCHEMA)


def http_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Fetch each game's news URL (built from ``game_titles``) on the executors."""
    reqs = request_urls(spark, root).select(F.col("appid").alias("request_id"), F.col("id_url").alias("url"))
    return fetch(reqs)


def poll_periodically(spark: SparkSession, requests: DataFrame, folder: str, every: str = "2 seconds",
                      ticks: int = 2, **fetch_options) -> DataFrame:
    """Fetch the whole request table once per tick of a processing-time trigger.

    The cadence is Spark's own trigger: a tick that overruns delays the next
    one instead of queueing the missed ticks, so there is no backfill; each
    request has bounded retries.  A rate stream is only the clock: each
    micro-batch polls every request and lands one snapshot under its batch id.
    """
    sink = TableSink("snapshots", folder=folder, idempotent=True)

    polled: list[int] = []

    def poll(clock: DataFrame, batch_id: int) -> None:
        snap = fetch(requests, **fetch_options).withColumn("tick", F.lit(batch_id).cast("bigint"))
        sink.write_batch(snap, batch_id)
        polled.append(batch_id)

    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    q = (clock.writeStream.queryName("periodic_poll").trigger(processingTime=every)
         .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(poll).start())
    try:
        while q.isActive and len(polled) < ticks:
            q.awaitTermination(0.5)
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"polling failed: {q.exception()}")
    # Earlier calls may have left ticks in the folder, and one more may start before the stop lands.
    return sink.read(spark).filter(F.col("tick").isin(polled[:ticks]))


def periodic_poll(spark: SparkSession, root: str) -> DataFrame:
    """Two ticks of polling every game's news URL: one snapshot of responses per tick."""
    reqs = request_urls(spark, root).select(F.col("appid").alias("request_id"), F.col("id_url").alias("url"))
    return poll_periodically(spark, reqs, run_dir(spark, "periodic-poll"), ticks=2, retries=1)


def request_outcomes(attempts: DataFrame) -> DataFrame:
    """One row per request: its job and due time, when it was answered with 200, its attempts and the early ones.

    A retry is early when sent before the time that the answer before it asked to wait was over.
    """
    one = attempts.dropDuplicates(["request_id", "attempt"])
    before = F.lag(F.struct("attempt", "answered_at", "retry_after")).over(Window.partitionBy("request_id").orderBy("attempt"))
    allowed = F.col("before.answered_at") + F.make_dt_interval(secs=F.col("before.retry_after"))
    early = (F.col("before.attempt") == F.col("attempt") - 1) & (F.col("sent_at") < allowed)
    answered = F.when((F.col("status") == 200) & F.col("answered_at").isNotNull(), F.struct("attempt", "answered_at"))
    return one.withColumn("before", before).groupBy("request_id").agg(
        F.min_by(F.struct("job", "due_at"), "attempt").alias("first"), F.min(answered)["answered_at"].alias("answered_at"),
        F.count(F.lit(1)).alias("attempts"), F.count_if(early).alias("early"),
    ).select("first.*", "answered_at", "attempts", "early")


def polling_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per polling job and UTC day: ticks missed, requests delivered and retried, early retries, and the delay of answers.

    A job is due every minute from its first tick to its last; days without requests
    have rows too. ``p95_seconds`` is the least delay that 95% of a day's delivered
    requests don't exceed.
    """
    requests = request_outcomes(read_table(spark, root, "fetch_attempts")).withColumn("tick", utc_floor(F.col("due_at"), 60))
    requests = requests.withColumn("day", utc_day(F.col("tick")))
    delay = (F.unix_micros("answered_at") - F.unix_micros("due_at")) / 1e6
    per_day = requests.withColumn("delay", delay).groupBy("job", "day").agg(
        F.count_distinct("tick").alias("ticks"), F.count(F.lit(1)).alias("requests"), F.count("answered_at").alias("delivered"),
        F.count_if(F.col("attempts") > 1).alias("retried"), F.sum("early").alias("early_retries"),
        F.expr("percentile_disc(0.95) within group (order by delay)").alias("p95_seconds"))
    minute = F.floor(F.unix_seconds("tick") / 60)
    span = requests.groupBy("job").agg(F.min(minute).alias("first"), F.max(minute).alias("last"), F.min("day").alias("from"), F.max("day").alias("to"))
    days = span.select("job", "first", "last", F.explode(F.sequence("from", "to")).alias("day"))
    start = F.unix_date("day") * F.lit(1440).cast("bigint")
    due = F.least("last", start + 1439) - F.greatest("first", start) + 1
    numbers = ("requests", "delivered", "retried", "early_retries")
    return days.join(per_day, ["job", "day"], "left").select(
        "job", "day", (due - F.coalesce("ticks", F.lit(0))).alias("missed_ticks"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], "p95_seconds")


# Reference SQL (DuckDB dialect, one view per recorded table) stating what
# the health summary returns; the tests compare the Spark job with it.
RESPONSE_STATUS_SUMMARY_SQL = """
SELECT feed, day, status, count(DISTINCT request_id) AS responses
FROM (
    SELECT 'count_polls' AS feed, CAST(polled_at AS DATE) AS day, status, request_id FROM count_polls
    UNION ALL SELECT 'ticker_polls', CAST(polled_at AS DATE), status, poll_id FROM ticker_polls
    UNION ALL SELECT 'news_responses', CAST(polled_at AS DATE), status, request_id FROM news_responses
    UNION ALL SELECT 'profile_probes', CAST(polled_at AS DATE), status, request_id FROM profile_probes
    UNION ALL SELECT 'game_probes', CAST(polled_at AS DATE), status, request_id FROM game_probes
)
GROUP BY 1, 2, 3
"""

RESPONSE_LOG_SQL = """
SELECT 'count_polls' AS feed, request_id, run_id, appid, CAST(NULL AS BIGINT) AS account_id, run_started_at,
       polled_at, status, body, error FROM count_polls
UNION ALL
SELECT 'profile_probes', request_id, run_id, NULL, account_id, NULL, polled_at, status, body, error FROM profile_probes
UNION ALL
SELECT 'game_probes', request_id, run_id, NULL, account_id, NULL, polled_at, status, body, error FROM game_probes
"""
