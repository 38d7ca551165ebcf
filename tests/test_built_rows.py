"""Queries over small tables built here, with the odd rows real feeds carry.

Every response body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedflow.plans import news, prices, profiles, requests
from helpers import assert_same_rows, run_sql, spark_rows, write_tables

UTC = dt.timezone.utc
PROBES = "request_id bigint, run_id bigint, account_id bigint, polled_at timestamp, status int, body string, error string"
POLLS = "poll_id bigint, run_id bigint, poll_seq int, polled_at timestamp, status int, body string, error string"
SEEN = "account_id bigint, first_seen_at timestamp"


def t(minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 0, minute, tzinfo=UTC)


def profile(name, **extra) -> str:
    return json.dumps({"response": {"players": [{"personaname": name, **extra}]}})


@pytest.fixture()
def probes_root(spark, tmp_path):
    rows = [
        (1, 1, 10, t(0), 200, profile("A", lastlogoff=0, timecreated=-1), None),
        (2, 2, 10, t(1), 200, profile("A"), None),
        (2, 2, 10, t(1), 200, profile("A"), None),           # a copy of request 2
        (3, 3, 10, t(2), 200, profile("B"), None),
        (4, 4, 10, t(3), 200, profile("A"), None),           # a name that returns opens a new period
        (5, 4, 10, t(4), 500, None, "server error"),
        (6, 4, 11, t(1), 200, '{"response":{"players":[]}}', None),
        (7, 4, 12, t(1), 200, "not json", None),
        (8, 4, 13, t(5), 200, profile("a "), None),
        (9, 4, 13, t(6), 200, profile("a"), None),            # case and spaces matter
        (10, 4, 17, t(7), None, None, "timeout"),
        (11, 4, 20, t(8), 200, profile("Z"), None),
    ]
    seen = [(13, t(0)), (13, t(0)), (99, t(9))]
    return write_tables(spark, tmp_path, {"profile_probes": (rows, PROBES), "seen_accounts": (seen, SEEN)})


def test_name_periods(spark, probes_root):
    got = sorted(spark_rows(profiles.profile_history(spark, probes_root)))
    us = lambda m: int(t(m).timestamp() * 1_000_000)
    assert got == sorted([
        (10, "A", us(0), us(2)), (10, "B", us(2), us(3)), (10, "A", us(3), None),
        (13, "a ", us(5), us(6)), (13, "a", us(6), None), (20, "Z", us(8), None),
    ])
    assert_same_rows(got, run_sql(profiles.DISPLAY_NAME_PERIODS_SQL, probes_root))


def test_id_space_gaps(spark, probes_root):
    got = sorted(spark_rows(profiles.id_space_gaps(spark, probes_root)))
    assert got == [(16, 14, 3), (19, 18, 2)]
    assert_same_rows(got, run_sql(profiles.ID_SPACE_GAPS_SQL, probes_root))


def test_first_hit_per_account_is_kept(spark, probes_root):
    got = {r["account_id"]: (r["request_id"], json.loads(r["profile"])["personaname"])
           for r in profiles.first_per_key(spark, probes_root).collect()}
    assert got == {10: (1, "A"), 13: (8, "a "), 20: (11, "Z")}


def test_seen_set(spark, probes_root):
    assert sorted(r[0] for r in profiles.exclude_seen(spark, probes_root).collect()) == [10, 20]
    grown = dict(spark_rows(profiles.extend_seen(spark, probes_root)))
    assert set(grown) == {10, 13, 20, 99}
    assert grown[13] == int(t(0).timestamp() * 1_000_000)


def test_epoch_text(spark, probes_root):
    got = {r["request_id"]: (r["created"], r["lastlogoff"]) for r in profiles.format_profile_times(spark, probes_root).collect()}
    assert got[1] == ("1969/12-31 23:59:59", "1970/01-01 00:00:00")
    assert got[2] == (None, None)


def test_epoch_text_in_zone(spark, tmp_path):
    rows = [(1, 1, 1, t(0), 200, profile("x", lastlogoff=1709251199), None)]
    root = write_tables(spark, tmp_path, {"profile_probes": (rows, PROBES)})
    got = profiles.format_profile_times(spark, root, zone="Asia/Seoul").collect()
    assert got[0]["lastlogoff"] == "2024/03-01 08:59:59"


@pytest.fixture()
def polls_root(spark, tmp_path):
    def body(*prices_):
        return json.dumps([{"symbol": f"S{i}", "price": p, "extra": i} for i, p in enumerate(prices_)])
    rows = [
        (1, 1, 0, t(0), 200, body("1.5", " -2e3 ", 7, "n/a", "3"), None),
        (2, 1, 1, t(1), 200, body("1,000.5", "2"), None),
        (3, 1, 2, t(2), 200, body(None, "2"), None),
        (4, 1, 3, t(3), 200, body("", "--", "+.5"), None),
        (5, 1, 4, t(4), 500, body("1"), "down"),
        (6, 1, 5, t(5), 200, '{"not": "an array"}', None),
        (7, 1, 6, t(6), 200, "[]", None),
        (8, 1, 7, t(7), None, None, "timeout"),
    ]
    return write_tables(spark, tmp_path, {"ticker_polls": (rows, POLLS)})


def test_price_text_parsing(spark, polls_root):
    got = {(r["poll_id"], r["item_pos"]): r["price"] for r in prices.parse_price_items(spark, polls_root).collect()}
    assert got == {(1, 0): 1.5, (1, 1): -2000.0, (1, 2): 7.0, (1, 3): None, (1, 4): 3.0,
                   (2, 0): None, (2, 1): 2.0, (3, 0): None, (3, 1): 2.0,
                   (4, 0): None, (4, 1): None, (4, 2): 0.5}


def test_valid_prefix_and_ticks(spark, polls_root):
    got = {r["poll_id"]: (r["items"], r["kept"], r["first_bad_pos"]) for r in prices.valid_prefix(spark, polls_root).collect()}
    assert got == {1: (5, 3, 3), 2: (2, 0, 0), 3: (2, 0, 0), 4: (3, 0, 0), 7: (0, 0, None)}
    ticks = prices.price_ticks(spark, polls_root).collect()
    assert sorted((r["poll_id"], r["item_pos"], r["symbol"], r["price"]) for r in ticks) == [
        (1, 0, "S0", 1.5), (1, 1, "S1", -2000.0), (1, 2, "S2", 7.0)]
    assert {r["timestamp"] for r in ticks} == {"2024-03-01T00:00:00"}


def test_message_keys_decode_back(spark, tmp_path):
    titles = [(1, "Counter  Strike", True, "x", "h"), (20, "블루 아카이브", False, None, "h"), (300, "", True, "y", "h")]
    root = write_tables(spark, tmp_path, {"game_titles": (titles, "appid bigint, title string, tracked boolean, genre string, icon_hash string")})
    for r in requests.message_key(spark, root).collect():
        assert int(bytes(r["id_key"]).decode("utf-8")) == r["appid"]
        assert bytes(r["name_key"]).decode("utf-8") == {a: n for a, n, *_ in titles}[r["appid"]]


def test_serialized_messages_keep_nulls(spark, tmp_path):
    items = [{"gid": "g1", "title": None, "url": "u", "contents": "c", "feedlabel": "f", "date": 5},
             {"gid": "g2", "title": "t", "url": "u", "contents": "c", "feedlabel": "f", "date": None, "extra": 1}]
    rows = [(1, 7, t(0), 200, json.dumps({"appnews": {"appid": 7, "newsitems": items}}), None)]
    root = write_tables(spark, tmp_path, {"news_responses": (rows, "request_id bigint, appid bigint, polled_at timestamp, status int, body string, error string")})
    got = {r["gid"]: json.loads(r["value"]) for r in news.serialize_records(spark, root).collect()}
    keys = {"gid", "title", "url", "contents", "feedlabel", "date"}
    assert all(set(v) == keys for v in got.values())
    assert got["g1"]["title"] is None and got["g2"]["date"] is None and got["g1"]["date"] == 5


def test_fetch_reports_errors_and_hides_secrets(spark):
    # Nothing listens on this port: every request fails fast, which is the point.
    reqs = spark.createDataFrame([(1, "http://127.0.0.1:9/a?x=1"), (2, "http://127.0.0.1:9/b")], "request_id bigint, url string")
    got = requests.fetch(reqs, timeout=1.0, retries=1, backoff=0.0, secrets={"key": "s3cr3t-made-up"}).collect()
    assert sorted(r["request_id"] for r in got) == [1, 2]
    for r in got:
        assert r["status"] is None and r["error"] and r["attempts"] == 2
        assert "s3cr3t-made-up" not in (r["error"] + r["url"])
