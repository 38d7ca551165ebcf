"""Declared record schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a news item, in declared order.  is_external_url is
# declared as text, so a JSON boolean reads as 'true' / 'false'.
NEWS_ITEM_FIELDS = [
    ("gid", T.StringType()),
    ("title", T.StringType()),
    ("url", T.StringType()),
    ("is_external_url", T.StringType()),
    ("author", T.StringType()),
    ("contents", T.StringType()),
    ("feedlabel", T.StringType()),
    ("date", T.LongType()),
    ("feedname", T.StringType()),
    ("feed_type", T.LongType()),
    ("appid", T.LongType()),
]

NEWS_ITEM = T.StructType([T.StructField(n, t) for n, t in NEWS_ITEM_FIELDS])

# A news topic record: the envelope of one app's latest items.
NEWS_ENVELOPE = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("newsitems", T.ArrayType(NEWS_ITEM)),
])

# The six fields the ingest job publishes per item, and requires to exist.
NEWS_MESSAGE_FIELDS = ["gid", "title", "url", "contents", "feedlabel", "date"]

NEWS_MESSAGE = T.StructType([
    T.StructField("gid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("contents", T.StringType()),
    T.StructField("feedlabel", T.StringType()),
    T.StructField("date", T.LongType()),
])

# Columns of a topic record, as the Kafka source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The twelve columns of the flat news index.
NEWS_INDEX_COLUMNS = [
    "appid", "gid", "title", "url", "is_external_url", "author", "contents",
    "feedlabel", "date", "feedname", "feed_type", "item_appid",
]
