"""Profile snapshot, discovery crawl and news source against brute-force Python answers."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedflow.plans import news, profiles
from feedflow.sinks.topic import TopicSink
from feedflow.sources.scan import run_scan, scan_ids
from helpers import write_tables


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _json(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _snapshot(root: str) -> list[tuple]:
    seen, by_run = set(), defaultdict(list)
    for r in _rows(root, "profile_probes"):
        if r["request_id"] in seen or r["status"] != 200:
            continue
        seen.add(r["request_id"])
        by_run[r["run_id"]].append(r)
    out = []
    for run, rs in by_run.items():
        bodies = [_json(r["body"]) for r in rs]
        # A run fails when any of its responses is unreadable or has a null response.
        if any(not ok or (isinstance(b, dict) and "response" in b and b["response"] is None) for b, ok in bodies):
            continue
        for r, (b, _) in zip(rs, bodies):
            resp = b.get("response") if isinstance(b, dict) else None
            players = resp.get("players") if isinstance(resp, dict) else None
            for pos, p in enumerate(players if isinstance(players, list) else []):
                userid = p.get("userid") if isinstance(p, dict) else None
                out.append((run, r["request_id"], r["account_id"], pos, None if userid is None else str(userid),
                            json.dumps(p, sort_keys=True)))
    return out


def test_snapshot_publishes_every_profile_of_good_runs(spark, root):
    got = [(r["run_id"], r["request_id"], r["account_id"], r["player_pos"], r["userid"],
            json.dumps(json.loads(r["profile"]), sort_keys=True)) for r in profiles.profile_snapshot(spark, root).collect()]
    assert sorted(got) == sorted(_snapshot(root))


def test_empty_runs_are_left_out(spark, root):
    counts = defaultdict(int)
    for row in _snapshot(root):
        counts[row[0]] += 1
    got = {r["run_id"]: r["profiles"] for r in profiles.skip_empty(spark, root).collect()}
    assert got == dict(counts)


def _earliest_hits(root: str) -> dict[int, dict]:
    earliest = {}
    for r in _rows(root, "profile_probes"):
        k = (r["polled_at"], r["request_id"])
        if r["account_id"] not in earliest or k < earliest[r["account_id"]][0]:
            earliest[r["account_id"]] = (k, r)
    hits = {}
    for acc, (_, r) in earliest.items():
        b, ok = _json(r["body"])
        resp = b.get("response") if ok and isinstance(b, dict) else None
        players = resp.get("players") if isinstance(resp, dict) else None
        if r["status"] == 200 and isinstance(players, list) and players:
            hits[acc] = players[0]
    return hits


def test_discovery_publishes_unseen_hits_with_first_page(spark, root):
    hits = _earliest_hits(root)
    seen = {r["account_id"] for r in _rows(root, "seen_accounts")}
    ranked = sorted(hits, reverse=True)
    want = {}
    for i, acc in enumerate(ranked):
        rank = i + 1
        page = 0 if rank <= 10 else (rank - 2) // 9  # first page holding the rank
        if acc not in seen:
            want[acc] = (page, json.dumps(hits[acc], sort_keys=True))
    got = {r["account_id"]: (r["page"], json.dumps(json.loads(r["profile"]), sort_keys=True))
           for r in profiles.profile_discovery(spark, root).collect()}
    assert got == want


def test_news_source_items_and_failures(spark, root):
    want = []
    for r in _rows(root, "news_responses"):
        if r["status"] is None or 400 <= r["status"] <= 599:
            continue
        b, ok = _json(r["body"])
        app = b.get("appnews") if ok and isinstance(b, dict) else None
        items = app.get("newsitems") if isinstance(app, dict) else None
        if not isinstance(items, list):
            continue
        for pos, it in enumerate(items):
            gid = it.get("gid") if isinstance(it, dict) else None
            want.append((r["request_id"], r["appid"], pos, None if gid is None else (gid if isinstance(gid, str) else json.dumps(gid)),
                         json.dumps(it, sort_keys=True)))
    got = [(r["request_id"], r["appid"], r["item_pos"], r["gid"], json.dumps(json.loads(r["item"]), sort_keys=True))
           for r in news.news_source(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_scanned_ids_have_no_gap_and_no_overlap(spark, tmp_path):
    seen = []
    for lowest, to_end in ((950, False), (950, False), (957, True), (912, True), (912, True)):
        run_scan(scan_ids(spark, 1003, lowest, budget=10, runs=2), lambda ids, _: seen.extend(map(tuple, ids.collect())),
                 str(tmp_path / "c"), to_end=to_end)
    assert sorted(seen, key=lambda r: -r[1]) == [((1003 - i) // 10, i) for i in range(1003, 911, -1)]


def test_crawl_stopped_anywhere_leaves_no_gap_and_no_repeat(spark, tmp_path, monkeypatch):
    """Steps cut short after landing, after publishing and after storing the cursor; one span has no hits."""
    at = dt.datetime(2024, 1, 1)
    probes = [(i, 0, i, 200, json.dumps({"response": {"players": [] if i % 3 == 0 or 40 <= i < 70 else [{"userid": i}]}}),
               None, at) for i in range(1, 121)]
    root = write_tables(spark, tmp_path, {
        "profile_probes": (probes, "request_id long, run_id long, account_id long, status int, body string, error string, polled_at timestamp"),
        "seen_accounts": ([(100, at), (100, at), (7, at)], "account_id long, first_seen_at timestamp")})
    hits = [i for i in range(120, 0, -1) if i % 3 and not 40 <= i < 70]
    want = {i: 0 if k < 10 else (k - 1) // 9 for k, i in enumerate(hits) if i not in (100, 7)}

    def crawl():
        return profiles.recorded_crawl(spark, root, str(tmp_path / "work"), pages=1, probes=20)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for _ in range(2):
        with monkeypatch.context() as m:  # stops before publishing
            m.setattr(profiles.TopicSink, "write", stop)
            with pytest.raises(KeyboardInterrupt):
                crawl().advance()
        with monkeypatch.context() as m:  # stops before the cursor is stored
            publish = profiles.TopicSink.write
            m.setattr(profiles.TopicSink, "write", lambda *a, **k: (publish(*a, **k), stop()))
            with pytest.raises(KeyboardInterrupt):
                crawl().advance()
        assert crawl().advance()
    steps = 2
    while crawl().advance():
        steps += 1
    assert steps >= 6
    sent = [int(r["key"]) for r in crawl().sink.read(spark).collect()]
    assert sorted(sent) == sorted(want)
    pages = {r["account_id"]: r["page"] for r in profiles.profile_discovery(spark, root, str(tmp_path / "work")).collect()}
    assert pages == want


@pytest.mark.parametrize("pages, probes", [(1, 1000), (3, 1000), (50, 7)])
def test_live_crawl_gives_the_pages_of_a_serial_one(spark, tmp_path, pages, probes):
    """A made-up service: hits grow rarer downwards, some ids fail, and no id is asked about twice."""
    def answers(i):
        return i % (2 if i > 300 else 9) == 0

    asked = []

    def ask(ids):
        asked.extend(r.account_id for r in ids.collect())
        hit = F.expr("account_id % if(account_id > 300, 2, 9) = 0")
        return ids.select("account_id", F.when(F.col("account_id") % 11 == 0, 500).otherwise(200).alias("status"),
                          F.when(hit, '{"response":{"players":[{"n":1}]}}').otherwise('{"response":{"players":[]}}').alias("body"))

    crawl = profiles.ProfileCrawl(spark, str(tmp_path), ask, 400, 1 if probes > 7 else 351, pages=pages, probes=probes)
    crawl.seen.add(spark.createDataFrame([(398,), (398,), (5000,)], "account_id bigint"), 0)
    steps = 0
    while crawl.advance():
        steps += 1
    serial, page, rank = {}, 0, 0
    for i in range(400, crawl.lowest - 1, -1):  # a page ends at its tenth hit, which opens the next one
        if answers(i) and i % 11:
            rank += 1
            if rank > 10:
                page, rank = page + 1, 2
            serial[i] = page
    assert {r.account_id: r.page for r in crawl.hits().collect()} == serial
    assert sorted(asked, reverse=True) == list(range(400, crawl.lowest - 1, -1)) and steps > 1
    assert sorted(int(r.key) for r in crawl.sink.read(spark).collect()) == sorted(set(serial) - {398})


def _wide(spark, folder) -> tuple[str, list[int]]:
    """Made-up probes of a few accounts, a billion ids apart."""
    at = dt.datetime(2024, 1, 1)
    ids = [76_561_190_000_000_000 + i * 1_000_000_007 for i in range(12)]
    schema = "request_id long, run_id long, account_id long, status int, body string, error string, polled_at timestamp"
    body = json.dumps({"response": {"players": [{"n": 1}], "games": [{"appid": 7}, {"appid": 8}]}})
    rows = [(k, 0, i, 200, body, None, at) for k, i in enumerate(ids)]
    return write_tables(spark, folder, {"profile_probes": (rows, schema), "game_probes": (rows, schema),
                                        "seen_accounts": ([(ids[3], at)], "account_id long, first_seen_at timestamp")}), ids


def _at_most(n: int, write):
    done = []

    def step(*args, **kwargs):
        done.append(1)
        assert len(done) <= n
        return write(*args, **kwargs)

    return step


def test_crawl_of_few_accounts_in_a_wide_id_space_takes_few_steps(spark, tmp_path, monkeypatch):
    """Long lists of hits are put in order by many tasks, with the same pages."""
    root, ids = _wide(spark, tmp_path)
    monkeypatch.setattr(profiles, "SHORT_LIST", 3)
    monkeypatch.setattr(profiles.TopicSink, "write", _at_most(4, profiles.TopicSink.write))
    pages = {r.account_id: r.page for r in profiles.profile_discovery(spark, root).collect()}
    assert pages == {i: int(k > 9) for k, i in enumerate(reversed(ids)) if i != ids[3]}
