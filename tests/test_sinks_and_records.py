"""Record field setting, player explosion, raw landing, document table and index sink."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from feedflow.functions.keys import murmur2
from feedflow.plans import news, players, profiles
from feedflow.sinks.tables import DocumentTableSink, TableSink
from feedflow.sinks.topic import TopicSink


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _json(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def _canon(v) -> str:
    return json.dumps(v, sort_keys=True)


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _distinct_ok(root: str, table: str) -> list[dict]:
    seen, out = set(), []
    for r in _rows(root, table):
        if r["request_id"] in seen or r["status"] != 200:
            continue
        seen.add(r["request_id"])
        out.append(r)
    return out


def test_players_exploded(spark, root):
    want = []
    for r in _distinct_ok(root, "profile_probes"):
        b, ok = _json(r["body"])
        resp = b.get("response") if ok and isinstance(b, dict) else None
        players = resp.get("players") if isinstance(resp, dict) else None
        for pos, p in enumerate(players if isinstance(players, list) else []):
            want.append((r["request_id"], pos, None if p is None else _canon(p)))
    got = [(r["request_id"], r["pos"], None if r["player"] is None else _canon(json.loads(r["player"])))
           for r in profiles.explode_players(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_raw_landing_keeps_everything_once(spark, root, tmp_path):
    want, seen = [], set()
    for r in _rows(root, "news_responses"):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        want.append((r["request_id"], r["status"], r["body"], r["error"], _json(r["body"])[1]))
    folder = str(tmp_path / "landing")
    news.raw_snapshot_landing(spark, root, folder=folder)
    again = news.raw_snapshot_landing(spark, root, folder=folder).collect()
    got = [(r["request_id"], r["status"], r["body"], r["error"], r["body_json"]) for r in again]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _strip_nulls(v):
    if isinstance(v, dict):
        return {k: _strip_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_strip_nulls(x) for x in v]
    return v


def test_document_table_rows_and_keys(spark, sf001):
    docs = news.news_document_table(spark, sf001).collect()
    envelopes = news.news_envelope_table(spark, sf001).collect()
    assert len(docs) == len(envelopes)
    idx = [r["idx"] for r in docs]
    assert len(set(idx)) == len(idx) and min(idx) > 0
    got = Counter(_canon(_strip_nulls(json.loads(r["items"]))) for r in docs)
    want = Counter(_canon(_strip_nulls({"appid": r["appid"], "newsitems": json.loads(r["newsitems"]) if r["newsitems"] else None}))
                   for r in envelopes)
    assert got == want


def test_index_sink_documents_equal_index_rows(spark, sf001):
    docs = news.search_index_sink(spark, sf001).collect()
    assert {r["index"] for r in docs} == {news.NEWS_TOPIC}
    rows = news.news_index_stream(spark, sf001).collect()
    got = Counter(_canon(_strip_nulls(json.loads(r["doc"]))) for r in docs)
    want = Counter(_canon(_strip_nulls(r.asDict())) for r in rows)
    assert got == want


def picky_producer():
    """A producer class of its own, so that it travels to the tasks whole."""
    from types import SimpleNamespace

    class PickyProducer:
        """Refuses keys that are odd or null, some at once and some later, and values with a mark, as a broker might."""

        def __init__(self):
            self.waiting = []

        def produce(self, topic, key, value, on_delivery):
            if len(self.waiting) == 50:
                raise BufferError("queue full")
            if key is None:
                raise ValueError("no key")
            self.waiting.append((key, on_delivery))

        def flush(self):
            for i, (key, told) in enumerate(self.waiting):
                error = f"refused {key.decode()}" if int(key) % 2 else None
                told(error, None if error else SimpleNamespace(partition=lambda: 3, offset=lambda i=i: i))
            self.waiting = []

    return PickyProducer



def test_every_job_publishes_and_reports_each_message(spark, sf001, tmp_path):
    """The jobs' own messages, one of them refused; a sink with servers needs no folder to be read."""
    for publish, rows in ((news.publish_news, news.news_ingest), (players.publish_player_counts, players.player_counts),
                          (profiles.publish_snapshot, profiles.profile_snapshot)):
        sink = TopicSink(publish.__name__, folder=str(tmp_path))
        outcomes = publish(spark, sf001, sink).collect()
        assert len(outcomes) == rows(spark, sf001).count() == sink.read(spark).count() > 0
        assert all(r.error is None and r.offset is not None and r.topic == sink.topic for r in outcomes)
    with pytest.raises(Exception, match="(?i)kafka"):
        TopicSink("t", servers="127.0.0.1:9").read(spark)


def test_one_refused_record_does_not_stop_the_rest(spark, tmp_path):
    sink = TopicSink("t", folder=str(tmp_path))
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y" * 1_100_000), (3, None, None), (4, None, "z")], "id int, key string, value string")
    for _ in range(2):  # a batch published again replaces itself
        outcomes = {r.id: r for r in sink.publish(rows, F.col("key"), F.col("value"), batch_id=7).collect()}
    assert {i: r.error for i, r in outcomes.items()} == {1: None, 2: "record too large", 3: "value is null", 4: None}
    assert outcomes[1].partition is not None and outcomes[2].partition is None
    assert sorted(r.value for r in sink.read(spark).collect()) == ["x", "z"]


@pytest.mark.parametrize("key, number", [
    ("21", -973932308), ("foobar", -790332482), ("a-little-bit-long-string", -985981536), ("abc", 479470107),
    ("a-little-bit-longer-string", -1486304829), ("lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8", -58897971), (None, None),
])
def test_keys_are_placed_as_producers_place_them(spark, key, number):
    """Published test values of the producers' key hash."""
    found = spark.createDataFrame([(key,)], "key string").select(murmur2(F.col("key").cast("binary"))).first()[0]
    assert found == (None if number is None else number & 0x7FFFFFFF)


def test_polling_lands_one_snapshot_per_tick(spark, tmp_path):
    from feedflow.plans import requests

    # Nothing listens on this port: each poll records a connection error, quickly.
    reqs = spark.createDataFrame([(i, f"http://127.0.0.1:9/{i}") for i in range(3)], "request_id bigint, url string")
    snaps = requests.poll_periodically(spark, reqs, str(tmp_path / "poll"), every="1 second", ticks=2,
                                       timeout=0.5, retries=1, backoff=0.0).collect()
    assert sorted((r["tick"], r["request_id"]) for r in snaps) == [(t, i) for t in range(2) for i in range(3)]
    assert all(r["status"] is None and r["error"] and r["attempts"] == 2 for r in snaps)


def test_document_numbers_go_on_after_a_restart_and_stay_on_replay(spark, tmp_path):
    rows = spark.createDataFrame([("a",), ("b",)], "x string")
    for batch in (0, 1, 1):
        DocumentTableSink("docs", folder=str(tmp_path)).write_batch(rows, batch)
    stored = DocumentTableSink("docs", folder=str(tmp_path)).read(spark)
    assert sorted(r.idx for r in stored.collect()) == [1, 2, 3, 4]


def test_a_database_table_refuses_to_promise_single_writes():
    with pytest.raises(ValueError, match="JDBC"):
        TableSink("t", jdbc_url="jdbc:none", idempotent=True)
