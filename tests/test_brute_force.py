"""Topic readers, stream windows, sinks and URL building against brute-force Python answers."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedflow.plans import news, players, prices, requests


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _text(b):
    return None if b is None else b.decode("utf-8", "replace")


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_topic_source_decodes_key_and_value(spark, root):
    want = sorted((r["partition"], r["offset"], _text(r["key"]), _text(r["value"]))
                  for r in _rows(root, "news_topic") if r["topic"] == news.NEWS_TOPIC)
    got = sorted((r["partition"], r["offset"], r["key_text"], r["value_text"])
                 for r in news.topic_source(spark, root).collect())
    assert got == want


def test_player_count_windows(spark, root):
    seen, windows = set(), defaultdict(list)
    for r in _rows(root, "count_polls"):
        if r["request_id"] in seen or r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        resp = body.get("response") if isinstance(body, dict) else None
        n = resp.get("player_count") if isinstance(resp, dict) else None
        if not _is_int(n):
            continue
        seen.add(r["request_id"])
        t = r["polled_at"].astimezone(dt.timezone.utc)
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        windows[(r["appid"], start)].append(n)
    got = {(r["appid"], r["window_start"].replace(tzinfo=dt.timezone.utc) if r["window_start"].tzinfo is None else r["window_start"]):
           (r["readings"], r["max_count"], round(r["avg_count"], 6))
           for r in players.player_count_window_stream(spark, root).collect()}
    want = {k: (len(v), max(v), round(sum(v) / len(v), 6)) for k, v in windows.items()}
    assert got == want


def _form_encode(text: str) -> str:
    out = []
    for b in text.encode("utf-8"):
        c = chr(b)
        if c.isascii() and (c.isalnum() or c in ".-*_"):
            out.append(c)
        elif c == " ":
            out.append("+")
        else:
            out.append(f"%{b:02X}")
    return "".join(out)


def test_request_urls(spark, root):
    got = {r["appid"]: (r["id_url"], r["name_url"]) for r in requests.request_urls(spark, root).collect()}
    want = {r["appid"]: (requests.ID_TEMPLATE.replace("{id}", str(r["appid"])),
                         requests.NAME_TEMPLATE.replace("{name}", _form_encode(r["title"])))
            for r in _rows(root, "game_titles")}
    assert got == want


def test_price_topic_round_trip(spark, sf001):
    ticks = {(r["poll_id"], r["item_pos"]): r for r in prices.price_ticks(spark, sf001).collect()}
    landed = prices.topic_sink(spark, sf001).collect()
    assert len(landed) == len(ticks) and all(r["key"] is None for r in landed)
    got = sorted((v["symbol"], float(v["price"]), v["timestamp"]) for v in (json.loads(r["value"]) for r in landed))
    want = sorted((t["symbol"], t["price"], t["timestamp"]) for t in ticks.values())
    assert got == want
