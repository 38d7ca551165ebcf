"""Estimating queries stay within their stated bounds of brute-force exact answers."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedflow.plans import prices


def _records(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _json_object(raw: bytes | None):
    if raw is None:
        return None
    try:
        v = json.loads(raw.decode("utf-8", "replace"))
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _exact_players(root: str) -> dict[int, int]:
    accounts = defaultdict(set)
    for r in _records(root, "activity_topic"):
        v = _json_object(r["value"])
        if v is not None and _is_int(v.get("appid")) and _is_int(v.get("account_id")):
            accounts[v["appid"]].add(v["account_id"])
    return {k: len(s) for k, s in accounts.items()}


def _exact_quantile(values: list[float], q: float) -> float:
    s = sorted(values)
    for i, v in enumerate(s):
        if (i + 1) >= q * len(s):
            return v
    return s[-1]


def test_price_quantiles_within_one_percent(spark, sf001):
    per_day = defaultdict(list)
    polls = spark.read.parquet(f"{sf001}/ticker_polls.parquet").select("poll_id", F.to_date("polled_at").alias("day"))
    for r in prices.price_ticks(spark, sf001).join(polls, "poll_id").collect():
        per_day[(r["symbol"], r["day"])].append(r["price"])
    got = prices.price_quantiles(spark, sf001).collect()
    assert {(r["symbol"], r["day"]) for r in got} == set(per_day)
    for r in got:
        vals = per_day[(r["symbol"], r["day"])]
        assert r["ticks"] == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            exact = _exact_quantile(vals, q)
            assert abs(r[col] - exact) <= 0.01 * abs(exact)
