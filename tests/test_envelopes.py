"""News envelope parsing, flattening and the item index against brute-force Python answers."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from feedflow.plans import news, prices
from helpers import write_tables

TEXT = ["gid", "title", "url", "is_external_url", "author", "contents", "feedlabel", "feedname"]


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool) and -2**63 <= x < 2**63


def _envelopes(root: str):
    for r in pq.read_table(f"{root}/news_topic.parquet").to_pylist():
        if r["topic"] != news.NEWS_TOPIC:
            continue
        v = None
        if r["value"]:
            try:
                v = json.loads(r["value"].decode("utf-8", "replace"))
            except ValueError:
                v = None
        yield r, (v if isinstance(v, dict) else None)


def _text(x):
    if x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))


def _items(root: str, render_date):
    out = []
    for _, v in _envelopes(root):
        items = v.get("newsitems") if v else None
        if not isinstance(items, list):
            continue
        appid = v.get("appid") if _is_int(v.get("appid")) else None
        for it in items:
            it = it if isinstance(it, dict) else {}
            date = it.get("date") if _is_int(it.get("date")) else None
            out.append((appid, *[_text(it.get(f)) for f in TEXT[:7]], render_date(date), _text(it.get("feedname")),
                        it.get("feed_type") if _is_int(it.get("feed_type")) else None,
                        it.get("appid") if _is_int(it.get("appid")) else None))
    return sorted(out, key=repr)


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_parse_messages(spark, root):
    want = []
    for r, v in _envelopes(root):
        flat = v is not None and "newsitems" not in v
        appid = v.get("appid") if v and not flat and _is_int(v.get("appid")) else None
        items = v.get("newsitems") if v else None
        want.append((r["partition"], r["offset"], appid, len(items) if isinstance(items, list) else None))
    got = [tuple(r) for r in news.parse_messages(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_flattened_items(spark, root):
    got = sorted((tuple(r) for r in news.flatten_struct(spark, root).collect()), key=repr)
    assert got == _items(root, lambda d: d)


def test_index_documents_render_dates(spark, root):
    def render(d):
        if d is None:
            return None
        return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=d)).strftime("%Y/%m-%d %H:%M:%S")
    got = sorted((tuple(r) for r in news.news_index_stream(spark, root).collect()), key=repr)
    assert got == _items(root, render)


def test_flat_messages_indexed(spark, root):
    def render(d):
        return None if d is None else (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=d)).strftime("%Y/%m-%d %H:%M:%S")
    want = []
    for _, v in _envelopes(root):
        if v is None or "gid" not in v or "newsitems" in v:
            continue
        s = {f: v.get(f) if isinstance(v.get(f), str) else None for f in ("gid", "title", "url", "contents", "feedlabel")}
        date = v.get("date") if _is_int(v.get("date")) else None
        want.append((None, s["gid"], s["title"], s["url"], None, None, s["contents"], s["feedlabel"], render(date),
                     None, None, None))
    got = sorted((tuple(r) for r in news.news_item_mode_index(spark, root).collect()), key=repr)
    assert got == sorted(want, key=repr)


# Made-up texts and whether each is one JSON value.
WHOLE = {'{"a":1}': True, ' [1, 2] ': True, "null": True, '{"a":1,"a":2}': True, '{"a":1} x': False, '{"a":1}{"b":2}': False,
         "1,2": False, '1],"x":[2': False, "1] x": False, '1},"x":{"b":2': False, '{"a":1': False, "": False, " ": False}


def test_only_whole_values_are_json(spark, tmp_path):
    rows = [(i, 1, None, 200, text, None) for i, text in enumerate(WHOLE)]
    root = write_tables(spark, tmp_path, {"news_responses": (
        rows, "request_id bigint, appid bigint, polled_at timestamp, status int, body string, error string")})
    landed = {r.body: r.body_json for r in news.raw_snapshot_landing(spark, root).collect()}
    assert landed == WHOLE


@pytest.mark.parametrize("value, appid, items", [
    ('{"appid":1,"newsitems":[]}', 1, 0), ('{"appid":1,"newsitems":[]} x', None, None), ('[{"appid":1}]', None, None),
    ('{"appid":"1","newsitems":[{"gid":"a"},{"gid":5}]}', None, 2), ('{"appid":2,"newsitems":"none"}', 2, None),
    ('{"appid":3},{"appid":4}', None, None), ("7", None, None), ("", None, None), (None, None, None),
])
def test_envelopes_are_whole_objects(spark, tmp_path, value, appid, items):
    record = (None, None if value is None else bytearray(value, "utf-8"), "game_news", 0, 1, None, 0)
    root = write_tables(spark, tmp_path, {"news_topic": ([record], "key binary, value binary, topic string, partition int, "
                                                                   "offset bigint, timestamp timestamp, timestampType int")})
    assert [tuple(r)[2:] for r in news.parse_messages(spark, root).collect()] == [(appid, items)]


def test_number_prices_keep_their_text(spark, tmp_path):
    body = '[{"symbol":"A","price":7.10},{"symbol":"B","price":1e5},{"symbol":"C","price":" 7.10"},{"price":null},5,{"price":[1]}]'
    root = write_tables(spark, tmp_path, {"ticker_polls": ([(1, 200, body)], "poll_id bigint, status int, body string")})
    polls = spark.read.parquet(f"{root}/ticker_polls.parquet").selectExpr("*", "timestamp '2024-01-01' polled_at", "'' error")
    polls.write.parquet(f"{root}/more/ticker_polls.parquet")
    found = prices.ticker_items(spark, f"{root}/more").orderBy("item_pos").collect()
    assert [r.price_text for r in found] == ["7.10", "1e5", " 7.10", None, None, None]
