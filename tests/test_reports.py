"""Polling reliability, crawl backfill and the topic jobs against brute-force Python answers."""

from __future__ import annotations

import datetime as dt
import json
import math
import threading
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedflow.plans import news, prices, profiles, requests, topics
from feedflow.sinks.topic import TopicSink

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _json(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return ValueError


def test_polling_reliability(spark, root):
    by_request = defaultdict(dict)
    for r in _rows(root, "fetch_attempts"):
        by_request[r["request_id"]].setdefault(r["attempt"], r)
    ticks, days = defaultdict(set), defaultdict(list)
    for attempts in by_request.values():
        first = attempts[min(attempts)]
        tick = first["due_at"].replace(second=0, microsecond=0)
        ticks[first["job"]].add(tick)
        answers = [a for n, a in sorted(attempts.items()) if a["status"] == 200 and a["answered_at"]]
        early = sum(n - 1 in attempts and None not in (attempts[n - 1]["answered_at"], attempts[n - 1]["retry_after"])
                    and a["sent_at"] < attempts[n - 1]["answered_at"] + dt.timedelta(seconds=attempts[n - 1]["retry_after"])
                    for n, a in attempts.items())
        delay = (answers[0]["answered_at"] - first["due_at"]).total_seconds() if answers else None
        days[first["job"], tick.date()].append((delay, len(attempts) > 1, early))
    want = []
    for job, known in ticks.items():
        missed, at = Counter(), min(known)
        while at <= max(known):
            missed[at.date()] += at not in known
            at += MINUTE
        for day, n in missed.items():
            done = days[job, day]
            delays = sorted(d for d, _, _ in done if d is not None)
            want.append((job, day, n, len(done), len(delays), sum(r for _, r, _ in done), sum(e for _, _, e in done),
                         round(delays[math.ceil(0.95 * len(delays)) - 1], 6) if delays else None))
    got = [(*tuple(r)[:7], r.p95_seconds if r.p95_seconds is None else round(r.p95_seconds, 6))
           for r in requests.polling_reliability(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_crawl_backfill_plan(spark, root):
    settled, probed = set(), set()
    for r in _rows(root, "crawl_probes"):
        probed.add(r["account_id"])
        body = _json(r["body"]) if r["status"] == 200 else None
        if isinstance(body, dict) and isinstance(body.get("response"), dict):
            settled.add(r["account_id"])
    want, opened, run = [], 0, []
    for i in [*range(max(probed), min(probed) - 1, -1), None]:
        if i is not None and i not in settled:
            run.append(i)
        elif run:
            failed = sum(x in probed for x in run)
            want.append((run[0], run[-1], len(run) - failed, failed, opened // 100))
            opened, run = opened + len(run), []
    assert sorted(tuple(r) for r in profiles.crawl_backfill_plan(spark, root).collect()) == sorted(want)


def test_backfill_spans_a_billion_ids(spark, tmp_path):
    ok = '{"response":{}}'
    probes = spark.createDataFrame([(5, 200, ok), (2_000_000_005, 200, ok), (2_000_000_009, 500, ok)], "account_id long, status int, body string")
    probes.write.parquet(f"{tmp_path}/crawl_probes.parquet")
    got = sorted(tuple(r) for r in profiles.crawl_backfill_plan(spark, str(tmp_path)).collect())
    assert got == [(2_000_000_004, 6, 1_999_999_999, 0, 0), (2_000_000_009, 2_000_000_006, 3, 1, 0)]


def _place(key: bytes, size: int) -> int:
    """MurmurHash2, word by word."""
    h = 0x9747B28C ^ len(key)
    for i in range(0, len(key) - 3, 4):
        k = int.from_bytes(key[i:i + 4], "little") * 0x5BD1E995 & 0xFFFFFFFF
        h = h * 0x5BD1E995 & 0xFFFFFFFF ^ (k ^ k >> 24) * 0x5BD1E995 & 0xFFFFFFFF
    if len(key) % 4:
        h = (h ^ int.from_bytes(key[len(key) // 4 * 4:], "little")) * 0x5BD1E995 & 0xFFFFFFFF
    h = (h ^ h >> 13) * 0x5BD1E995 & 0xFFFFFFFF
    return ((h ^ h >> 15) & 0x7FFFFFFF) % size


def test_topic_partition_plan(spark, root):
    want = {(n, p): [set(), 0, 0, 0] for n in (6, 12, 24) for p in range(n)}
    for r in _rows(root, "activity_topic"):
        for n in (6, 12, 24) if r["key"] is not None else ():
            p = _place(r["key"], n)
            at = want[n, p]
            at[0].add(r["key"])
            at[1] += 1
            at[2] += len(r["value"] or b"")
            at[3] += p != r["partition"]
    got = {(r.partitions, r.partition): [r["keys"], r.records, r.value_bytes, r.moved] for r in topics.topic_partition_plan(spark, root).collect()}
    assert got == {k: [len(v[0]), *v[1:]] for k, v in want.items()}


def _reason(value: bytes | None, topic: str) -> str | None:
    if not value:
        return "no value"
    v = _json(value.decode("utf-8", "replace"))
    if not isinstance(v, dict):
        return "not JSON" if v is ValueError else "not an object"
    if topic == news.NEWS_TOPIC:
        good = isinstance(v["newsitems"], list) if "newsitems" in v else "gid" in v
    else:
        good = all(type(v.get(k)) is int for k in ("appid", "account_id"))
    return None if good else "wrong shape"


def test_dead_letters_survive_restarts(spark, root, tmp_path):
    want = Counter()
    for table in ("news_topic", "activity_topic"):
        for r in _rows(root, table):
            if reason := _reason(r["value"], r["topic"]):
                want[r["topic"], r["partition"], r["offset"], reason, r["value"]] += 1
    for _ in range(2):
        letters = topics.topic_dead_letters(spark, root, str(tmp_path)).collect()
        got = Counter((r.topic, r.partition, r.offset, r.reason, None if r.value is None else bytes(r.value)) for r in letters)
        assert got == want


def test_a_poll_is_stamped_once_for_all_its_items(spark, sf001):
    plan = prices.ticks_of(prices._polls(spark, sf001))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    explode = next(i for i, line in enumerate(plan) if "Generate" in line)
    assert not any("date_format" in line for line in plan[:explode])
