"""Fetching: pace per host, waits that hosts ask for, retries and masked secrets, with a clock that only the test moves."""

from __future__ import annotations

import datetime as dt

import pytest

from feedflow.plans import requests
from feedflow.sources.http import Fetcher, Pace, asked_wait


class Clock:
    def __init__(self):
        self.now = 100.0

    def __call__(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


@pytest.fixture()
def clock():
    return Clock()


def scripted(answers, clock, times, **options) -> Fetcher:
    """A fetcher whose requests get made-up answers, in order."""
    fetcher = Fetcher(**options)
    left = iter(answers)
    fetcher.get = lambda url: (times.append(clock.now), next(left))[1]
    return fetcher


def test_the_rate_is_kept(clock):
    times, pace = [], Pace(4, clock, clock.sleep)
    fetcher = scripted([(200, "x", None, None)] * 20, clock, times)
    for _ in range(20):
        fetcher.fetch("u", pace)
    assert times == [100 + i / 4 for i in range(20)]


def test_a_host_is_left_alone_as_long_as_it_asks(clock):
    times, pace = [], Pace(None, clock, clock.sleep)
    busy = (429, "slow down", "429", "30")
    fetcher = scripted([busy, (200, "x", None, None), (200, "y", None, None)], clock, times)
    status, body, _, _, elapsed, attempts = fetcher.fetch("u", pace)
    fetcher.fetch("v", pace)
    assert (status, body, elapsed, attempts) == (200, "x", 30_000, 2) and times == [100, 130, 130]


def test_long_waits_and_many_failures_are_answers(clock):
    times, pace = [], Pace(None, clock, clock.sleep)
    fetcher = scripted([(429, "", "429", "3600")] + [(503, "", "503", None)] * 3 + [(404, "", "404", None)], clock, times, backoff=1)
    assert [fetcher.fetch("u", pace)[::5] for _ in range(3)] == [(429, 1), (503, 3), (404, 1)]
    assert times == [100, 100, 101, 103, 103]


def test_waits_are_seconds_or_dates():
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert [asked_wait(h, now) for h in (None, "7", "Mon, 01 Jan 2024 00:01:00 GMT", "Sun, 31 Dec 2023 00:00:00 GMT", "soon")] == [
        None, 7, 60, 0, None]


def test_requests_spread_over_tasks_and_hide_secrets(spark):
    """Nothing listens on this port."""
    wanted = spark.range(40).selectExpr("id request_id", "concat('http://127.0.0.1:9/', id) url").coalesce(1)
    answers = requests.fetch(wanted, timeout=0.5, retries=0, secrets={"key": "made up"})
    assert answers.rdd.getNumPartitions() >= 8
    rows = answers.collect()
    assert sorted(r.request_id for r in rows) == list(range(40))
    assert all(r.status is None and r.error and "made" not in r.error and "key" not in r.url for r in rows)
    assert Fetcher(secrets={"key": "made up"}).masked("at ?key=made+up: made up") == "at ?key=***: ***"
