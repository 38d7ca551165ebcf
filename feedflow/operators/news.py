"""News transforms: envelope parsing, item explosion, flattening and projection.

The topic side reads envelopes ``{appid, newsitems[]}`` with the declared
schema; the response side reads ``appnews.newsitems`` from fetched bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions import json as J
from feedflow.functions.time import format_epoch
from feedflow.schemas import NEWS_ENVELOPE, NEWS_INDEX_COLUMNS, NEWS_ITEM_FIELDS, NEWS_MESSAGE_FIELDS


def parse_envelopes(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp", "topic")) -> DataFrame:
    """Topic records to ``(keep..., appid, newsitems)`` with the envelope schema.

    The value is decoded as UTF-8 (invalid bytes become U+FFFD) and parsed
    once; anything that does not parse leaves nulls.
    """
    env = J.parse_with_schema(J.decode_text("value"), NEWS_ENVELOPE)
    return records.select(*keep, env.getField("appid").alias("appid"), env.getField("newsitems").alias("newsitems"))


def explode_items(df: DataFrame, array: str, pos: str = "pos", item: str = "item") -> DataFrame:
    """One row per array element with its 0-based position.

    A null or empty array gives no row; a null element gives a row with a
    null item.  Written as ``posexplode_outer`` plus a position filter so the
    parse above it is evaluated once (a plain ``explode`` makes the optimizer
    copy the parse into an inferred non-empty filter).
    """
    others = [c for c in df.columns if c != array]
    out = df.select(*others, F.posexplode_outer(array).alias(pos, item))
    return out.filter(F.col(pos).isNotNull())


def flatten_items(df: DataFrame, item: str = "item", inner_appid: str = "item_appid") -> DataFrame:
    """Promote item fields beside the envelope ``appid``; the item's appid becomes ``item_appid``."""
    others = [c for c in df.columns if c != item]
    fields = [F.col(f"{item}.{n}").alias(inner_appid if n == "appid" else n) for n, _ in NEWS_ITEM_FIELDS]
    return df.select(*others, *fields)


def index_rows(envelopes: DataFrame, zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes to the flat twelve-column news index, date as ``yyyy/MM-dd HH:mm:ss``."""
    items = flatten_items(explode_items(envelopes.select(*keep, "appid", "newsitems"), "newsitems", pos="item_pos"))
    return items.select(
        *keep, *(["item_pos"] if keep else []),
        *[format_epoch(F.col("date"), zone).alias("date") if c == "date" else F.col(c) for c in NEWS_INDEX_COLUMNS],
    )


def envelope_table_rows(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: ``appid`` and ``newsitems`` as JSON text of the declared fields."""
    return envelopes.select(*keep, "appid", F.to_json("newsitems").alias("newsitems"))


def item_mode_rows(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Flat six-field messages (a ``gid`` key, no ``newsitems`` key) as index rows.

    Columns the flat message does not carry are null.
    """
    v = J.parse(J.decode_text("value"))
    msg = records.select(v.alias("v")).filter(J.get(F.col("v"), "$.gid").isNotNull() & J.get(F.col("v"), "$.newsitems").isNull())
    m = F.col("v")
    text = {n: J.as_str(J.get(m, f"$.{n}")) for n in ("gid", "title", "url", "contents", "feedlabel")}
    date = format_epoch(J.as_int(J.get(m, "$.date")), zone)
    cols = {
        "appid": F.lit(None).cast("bigint"), **text, "is_external_url": F.lit(None).cast("string"),
        "author": F.lit(None).cast("string"), "date": date, "feedname": F.lit(None).cast("string"),
        "feed_type": F.lit(None).cast("bigint"), "item_appid": F.lit(None).cast("bigint"),
    }
    return msg.select(*[cols[c].alias(c) for c in NEWS_INDEX_COLUMNS])


def response_items(responses: DataFrame) -> DataFrame:
    """News responses with ``items`` (array<variant> of ``appnews.newsitems``) and ``reason``.

    ``reason`` is null for a usable response and names the failure otherwise:
    no response, status 400-599, a body that is not JSON, ``appnews`` absent
    or null, or ``newsitems`` absent, null or not an array.  The body is
    parsed once, and once more by a filter on these columns.
    """
    status = F.col("status")

    def read(v: Column) -> Column:
        items = J.as_array(J.get(v, "$.appnews.newsitems"))
        reason = (
            F.when(status.isNull(), F.lit("no response"))
            .when(status.between(400, 599), F.lit("error status"))
            .when(v.isNull(), F.lit("not JSON"))
            .when(J.get(v, "$.appnews").isNull() | J.is_null(J.get(v, "$.appnews")), F.lit("no appnews"))
            .when(items.isNull(), F.lit("no newsitems"))
        )
        return F.struct(items.alias("items"), reason.alias("reason"))

    df = responses.withColumn("_read", J.with_value(J.parse(F.col("body")), read))
    return df.withColumns({"items": F.col("_read.items"), "reason": F.col("_read.reason")}).drop("_read")


def missing_required(item: Column) -> Column:
    """Sorted list of the six required keys an item object lacks (JSON null counts as present)."""
    checks = [F.when(J.get(item, f"$.{n}").isNull(), F.lit(n)) for n in sorted(NEWS_MESSAGE_FIELDS)]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def required_fields(item: Column) -> list[Column]:
    """The six message fields of an item: text ones as text, ``date`` as bigint."""
    out = []
    for n in NEWS_MESSAGE_FIELDS:
        x = J.get(item, f"$.{n}")
        out.append((J.as_int(x) if n == "date" else J.text_value(x)).alias(n))
    return out
