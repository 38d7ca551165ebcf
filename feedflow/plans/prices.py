"""Price feed: recorded ticker polls to stamped ticks, bars, quantiles and topic records.

A poll's body is a JSON array of ``{symbol, price}`` items.  A bad price ends
its poll (the items before it are kept, it and later ones are lost), which is
decided inside each row with array functions, so no step needs a shuffle
until a report groups by symbol.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions import json as J
from feedflow.functions.buckets import utc_day, utc_floor
from feedflow.functions.price import is_decimal_text, parse_price
from feedflow.functions.time import stamp_utc
from feedflow.operators.responses import latest_per_key
from feedflow.session import run_dir
from feedflow.sinks.topic import TopicSink
from feedflow.sources.tables import read_table, stream_table
from feedflow.streaming.windows import closed_windows

PRICE_TOPIC = "coinPrice"


def price_text(item: Column) -> Column:
    """An item's price: the JSON string, or the JSON text of a number; null when null or absent."""
    return J.scalar_text(J.get(item, "$.price"))


def polls_with_items(polls: DataFrame, usable_only: bool = True) -> DataFrame:
    """Usable polls (status 200, body a JSON array) with ``items`` and the valid prefix.

    Adds ``items`` (array<variant>), ``n_items``, ``first_bad_pos`` (0-based
    position of the first item whose price is not a decimal, null when all are
    valid) and ``kept`` (items before it).  With ``usable_only=False`` polls
    whose body is not an array stay, with null columns: callers that explode
    the items drop them anyway, and a filter on the parsed array would be
    pushed below the parse and parse every body twice.
    """
    df = polls.filter(F.col("status") == 200).withColumn("items", J.as_array(J.parse(F.col("body"))))
    if usable_only:
        df = df.filter(F.col("items").isNotNull())
    bad = F.transform("items", lambda it: ~is_decimal_text(price_text(it)))
    first = F.array_position(bad, True)
    return (df.withColumn("n_items", F.size("items").cast("int"))
              .withColumn("first_bad_pos", F.when(first > 0, (first - 1).cast("int")))
              .withColumn("kept", F.coalesce(F.col("first_bad_pos"), F.col("n_items"))))


def item_rows(polls: DataFrame, prefix_only: bool) -> DataFrame:
    """One row per item (or per kept item) with ``item_pos`` and the item variant."""
    df = polls_with_items(polls, usable_only=False)
    if prefix_only:
        df = df.withColumn("items", F.slice("items", F.lit(1), F.col("kept")))
    cols = [c for c in df.columns if c not in ("items", "body", "error")]
    out = df.select(*cols, F.posexplode_outer("items").alias("item_pos", "item"))
    return out.filter(F.col("item_pos").isNotNull()).withColumn("item_pos", F.col("item_pos").cast("int"))


def ticks_of(polls: DataFrame) -> DataFrame:
    """Stamped numeric ticks: poll_id, item_pos, symbol, price, timestamp (plus poll columns)."""
    # A poll is stamped once, not with each of its items.
    rows = item_rows(polls.withColumn("timestamp", stamp_utc(F.col("polled_at"))), prefix_only=True)
    it = F.col("item")
    return rows.withColumn("price_text", price_text(it)).select(
        "poll_id", "run_id", "polled_at", "item_pos", "item",
        J.as_str(J.get(it, "$.symbol")).alias("symbol"),
        parse_price(F.col("price_text")).alias("price"),
        "timestamp",
    )


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticker_polls")


# A price written as a JSON number. A quote inside a JSON string has a backslash before it.
NUMBER_PRICE = r'(?<!\\)("price"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'


def ticker_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every usable poll, bad prices included, price kept as text.

    Numbers are put in quotes before parsing, since a parsed 7.10 would come back as 7.1.
    """
    polls = _polls(spark, root).withColumn("body", F.regexp_replace("body", NUMBER_PRICE, '$1"$2"'))
    rows = item_rows(polls, prefix_only=False)
    it = F.col("item")
    return rows.select("poll_id", "item_pos", "polled_at", J.as_str(J.get(it, "$.symbol")).alias("symbol"),
                       price_text(it).alias("price_text"))


def parse_price_items(spark: SparkSession, root: str) -> DataFrame:
    """Each item's price text as a double, null for anything that is not a decimal number."""
    rows = item_rows(_polls(spark, root), prefix_only=False)
    return rows.select("poll_id", "item_pos", parse_price(price_text(F.col("item"))).alias("price"))


def valid_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Per usable poll: array length, leading valid items kept, position of the first bad one."""
    df = polls_with_items(_polls(spark, root))
    return df.select("poll_id", F.col("n_items").alias("items"), "kept", "first_bad_pos")


def price_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Recorded polls to stamped numeric ticks, each poll cut at its first bad price."""
    return ticks_of(_polls(spark, root)).select("poll_id", "item_pos", "symbol", "price", "timestamp")


def stamp_utc_polls(spark: SparkSession, root: str) -> DataFrame:
    """One UTC ISO-8601 stamp per successful poll, fraction left out when zero."""
    df = _polls(spark, root).filter(F.col("status") == 200)
    return df.select("poll_id", stamp_utc(F.col("polled_at")).alias("stamp"))


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Topic values: the whole item, price as a JSON number and the poll's timestamp added."""
    value = J.set_fields(J.as_object(F.col("item")), {"price": F.col("price"), "timestamp": F.col("timestamp")})
    return ticks.select("poll_id", "item_pos", value.alias("value"))


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish every tick unkeyed to the price topic (offline folder) and read back what landed."""
    sink = TopicSink(PRICE_TOPIC, folder=f"{run_dir(spark, 'price-topic')}/topics",
                     options={"acks": "0", "batch.size": "32768", "linger.ms": "10", "compression.type": "snappy"})
    sink.write(tick_messages(ticks_of(_polls(spark, root))), None, F.col("value"))
    return sink.read(spark).select("key", "value")


def price_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC bars per symbol with tick counts."""
    t = ticks_of(_polls(spark, root)).withColumn("minute", utc_floor(F.col("polled_at"), 60))
    order = F.struct("polled_at", "poll_id", "item_pos")
    return t.groupBy("symbol", "minute").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("ticks"),
    )


def latest_prices(ticks: DataFrame) -> DataFrame:
    """The newest tick per symbol by (polled_at, poll_id)."""
    return latest_per_key(ticks, ["symbol"], ["polled_at", "poll_id", "item_pos"], ["price", "polled_at", "poll_id", "item_pos"]).drop("item_pos")


def merge_latest_prices(current: DataFrame, ticks: DataFrame) -> DataFrame:
    """Upsert ticks into the current-price table; older or repeated ticks change nothing."""
    incoming = latest_prices(ticks).withColumn("item_pos", F.lit(None).cast("int"))
    base = current.withColumn("item_pos", F.lit(None).cast("int"))
    return latest_per_key(base.unionByName(incoming), ["symbol"], ["polled_at", "poll_id"], ["price", "polled_at", "poll_id"])


def price_latest_merge(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Current price per symbol: every tick upserted into ``current`` (empty when not
    given), so older ticks never overwrite newer ones."""
    ticks = ticks_of(_polls(spark, root))
    if current is None:
        return latest_prices(ticks)  # merging into an empty table
    return merge_latest_prices(current, ticks)


def price_quantiles(spark: SparkSession, root: str, accuracy: int = 100_000) -> DataFrame:
    """Daily median and 95th percentile per symbol from mergeable quantile sketches."""
    t = ticks_of(_polls(spark, root)).withColumn("day", utc_day(F.col("polled_at")))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return t.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q")).select(
        "symbol", "day", "ticks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def ticker_poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run: polls made, polls usable and ticks kept, with first and last poll time."""
    polls = _polls(spark, root)
    usable = polls_with_items(polls).select("poll_id", "kept")
    df = polls.join(usable, "poll_id", "left")
    return df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count("kept").alias("ok_polls"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("ticks"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def price_window_stream(spark: SparkSession, root: str, lateness: timedelta | None = None, work: str | None = None) -> DataFrame:
    """Stream ticks into one-minute windows per symbol and return each window once it can no longer change.

    Every tick counts, however late it arrives. The end of the input closes all
    windows; with ``lateness``, the longest delay of a tick, only those that ended
    that long before the newest tick are returned.
    """
    ticks = ticks_of(stream_table(spark, root, "ticker_polls")).select("symbol", "polled_at", "price")
    measures = {"ticks": (F.count(F.lit(1)), F.sum), "total": (F.sum("price"), F.sum),
                "min_price": (F.min("price"), F.min), "max_price": (F.max("price"), F.max)}
    windows = closed_windows(spark, ticks, "price_windows", work or run_dir(spark, "price-windows"), "symbol", "1 minute",
                             measures, lateness=lateness)
    return windows.select("symbol", "window_start", "window_end", "ticks", (F.col("total") / F.col("ticks")).alias("avg_price"),
                          "min_price", "max_price")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per recorded table) stating what
# the tick queries return; the tests compare the Spark jobs with it.
# --------------------------------------------------------------------------

PRICE_ITEMS_SQL = r"""
WITH polls AS (
    SELECT poll_id, run_id, polled_at, json_extract(doc, '$[*]') AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM ticker_polls)
    WHERE status = 200 AND json_type(doc) = 'ARRAY'
),
items AS (
    SELECT poll_id, run_id, polled_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos
    FROM polls
),
priced AS (
    SELECT *, CASE WHEN json_type(item, '$.price') = 'VARCHAR' THEN item ->> '$.price'
                   WHEN json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN CAST(json_extract(item, '$.price') AS VARCHAR) END AS price_text
    FROM items
)
SELECT *, COALESCE(regexp_full_match(price_text, '\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*'), false) AS ok
FROM priced
"""

PRICE_TICKS_SQL = f"""
WITH checked AS ({PRICE_ITEMS_SQL}),
first_bad AS (SELECT poll_id, min(item_pos) FILTER (WHERE NOT ok) AS bad FROM checked GROUP BY poll_id)
SELECT c.poll_id, CAST(c.item_pos AS INTEGER) AS item_pos,
       CASE WHEN json_type(c.item, '$.symbol') = 'VARCHAR' THEN c.item ->> '$.symbol' END AS symbol,
       CAST(regexp_extract(c.price_text, '^\\s*(\\S+)\\s*$', 1) AS DOUBLE) AS price,
       CASE WHEN epoch_us(c.polled_at) % 1000000 = 0 THEN strftime(c.polled_at, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(c.polled_at, '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp
FROM checked c JOIN first_bad f USING (poll_id)
WHERE f.bad IS NULL OR c.item_pos < f.bad
"""

VALID_PREFIX_SQL = f"""
WITH polls AS (
    SELECT poll_id, CAST(json_array_length(doc) AS INTEGER) AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM ticker_polls)
    WHERE status = 200 AND json_type(doc) = 'ARRAY'
),
checked AS ({PRICE_ITEMS_SQL}),
first_bad AS (SELECT poll_id, CAST(min(item_pos) FILTER (WHERE NOT ok) AS INTEGER) AS bad FROM checked GROUP BY poll_id)
SELECT p.poll_id, p.items, CAST(COALESCE(f.bad, p.items) AS INTEGER) AS kept, f.bad AS first_bad_pos
FROM polls p LEFT JOIN first_bad f USING (poll_id)
"""

MINUTE_BARS_SQL = f"""
WITH ticks AS ({PRICE_TICKS_SQL}),
timed AS (SELECT t.*, p.polled_at FROM ticks t JOIN ticker_polls p USING (poll_id))
SELECT symbol, date_trunc('minute', polled_at) AS minute,
       arg_min(price, (polled_at, poll_id, item_pos)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (polled_at, poll_id, item_pos)) AS close, count(*) AS ticks
FROM timed
GROUP BY 1, 2
"""

CURRENT_PRICES_SQL = f"""
WITH ticks AS ({PRICE_TICKS_SQL}),
timed AS (SELECT t.*, p.polled_at FROM ticks t JOIN ticker_polls p USING (poll_id))
SELECT symbol, price, polled_at, poll_id
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC, poll_id DESC, item_pos DESC) AS rn FROM timed)
WHERE rn = 1
"""

POLL_COVERAGE_SQL = f"""
WITH usable AS ({VALID_PREFIX_SQL})
SELECT p.run_id, count(*) AS polls, count(u.poll_id) AS ok_polls, CAST(COALESCE(sum(u.kept), 0) AS BIGINT) AS ticks,
       min(p.polled_at) AS first_polled_at, max(p.polled_at) AS last_polled_at
FROM ticker_polls p LEFT JOIN usable u USING (poll_id)
GROUP BY p.run_id
"""

POLL_STAMPS_SQL = """
SELECT poll_id,
       strftime(polled_at, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(polled_at) % 1000000 = 0 THEN ''
               ELSE '.' || lpad(CAST(epoch_us(polled_at) % 1000000 AS VARCHAR), 6, '0') END AS stamp
FROM ticker_polls
WHERE status = 200
"""

TICKER_ITEM_ROWS_SQL = f"""
SELECT poll_id, CAST(item_pos AS INTEGER) AS item_pos, polled_at,
       CASE WHEN json_type(item, '$.symbol') = 'VARCHAR' THEN item ->> '$.symbol' END AS symbol, price_text
FROM ({PRICE_ITEMS_SQL})
"""

PARSED_PRICES_SQL = f"""
SELECT poll_id, CAST(item_pos AS INTEGER) AS item_pos,
       CASE WHEN ok THEN CAST(regexp_extract(price_text, '^\\s*(\\S+)\\s*$', 1) AS DOUBLE) END AS price
FROM ({PRICE_ITEMS_SQL})
"""
