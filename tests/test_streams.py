"""Streaming jobs: first-record dedup, windows and exactly-once appends against batch answers."""

from __future__ import annotations

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedflow.plans import news, players, prices
from helpers import assert_same_rows, spark_rows


def _is_int(x) -> bool:
    return isinstance(x, int) and not isinstance(x, bool)


def _topic(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _value(raw):
    if raw is None:
        return None
    try:
        return json.loads(raw.decode("utf-8", "replace"))
    except ValueError:
        return None


def test_news_dedup_keeps_first_occurrence_per_gid(spark, sf001):
    first = {}
    for r in _topic(sf001, "news_topic"):
        v = _value(r["value"])
        items = v.get("newsitems") if isinstance(v, dict) else None
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            gid = item.get("gid") if isinstance(item, dict) else None
            if isinstance(gid, str):
                order = (r["timestamp"], r["partition"], r["offset"], pos)
                if gid not in first or order < first[gid]:
                    first[gid] = order
    got = news.news_dedup_stream(spark, sf001).collect()
    assert {r["gid"]: (r["partition"], r["offset"]) for r in got} == {g: o[1:3] for g, o in first.items()}


def test_price_windows_equal_minute_bars(spark, sf001):
    bars = prices.price_minute_bars(spark, sf001).select(
        "symbol", F.col("minute").alias("window_start"), "ticks", F.col("low").alias("min_price"),
        F.col("high").alias("max_price"))
    windows = prices.price_window_stream(spark, sf001).select("symbol", "window_start", "ticks", "min_price", "max_price")
    assert sorted(bars.collect()) == sorted(windows.collect())


def test_windows_are_emitted_once_they_have_closed(spark, sf001, tmp_path):
    """Windows that late ticks may still reach are held back; those returned never change afterwards."""
    polls = spark.read.parquet(f"{sf001}/ticker_polls.parquet")
    times = sorted(r[0] for r in polls.select("polled_at").collect())
    middle, lateness = times[len(times) // 2], timedelta(minutes=3)
    whole = {tuple(r[:3]): tuple(r[3:]) for r in prices.price_window_stream(spark, sf001).collect()}
    seen: dict = {}
    for rows in (polls.filter(F.col("polled_at") <= middle), polls.filter(F.col("polled_at") > middle)):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/ticker_polls.parquet")
        windows = prices.price_window_stream(spark, str(tmp_path), lateness, f"{tmp_path}/work").collect()
        got = {tuple(r[:3]): tuple(r[3:]) for r in windows}
        assert seen.items() <= got.items()
        assert 0 < len(got) - len(seen) and len(got) < len(whole)
        seen = got
    last = max(end for _, _, end in whole)
    assert {w for w in whole if w[2] <= last - lateness - timedelta(minutes=1)} <= set(seen)
    assert all(end <= last - lateness for _, _, end in seen)


def test_checkpointed_append_lands_each_item_once(spark, sf001):
    rows = news.checkpointed_append(spark, sf001)
    keys = rows.select("partition", "offset", "item_pos")
    assert keys.count() == keys.distinct().count()
    assert rows.count() == news.news_index_stream(spark, sf001).count()


def test_fan_out_sinks_each_get_their_rows(spark, sf001):
    got = {r["sink"]: r["rows"] for r in news.stream_fan_out(spark, sf001).collect()}
    assert got["index"] == news.news_index_stream(spark, sf001).count()
    assert got["table"] == spark.read.parquet(f"{sf001}/news_topic.parquet").count()


@pytest.mark.parametrize("job, table", [
    (news.topic_source, "news_topic"), (news.checkpointed_append, "news_topic"),
    (news.news_item_mode_index, "news_topic"), (news.news_document_table, "news_topic"),
    (news.news_dedup_stream, "news_topic"),
    
    (prices.price_window_stream, "ticker_polls"), (players.player_count_window_stream, "count_polls"),
])
def test_stopped_stream_resumes_in_its_folder(spark, data_root, tmp_path, job, table):
    whole = str(data_root / "sf0.001")
    rows = spark.read.parquet(f"{whole}/{table}.parquet")
    part = F.pmod(F.xxhash64(*rows.columns[:3]), F.lit(2))
    work, got = str(tmp_path / "work"), None
    for i in (0, 1, 2):  # the last call finds nothing new
        rows.filter(part == i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        got = job(spark, str(tmp_path), work=work)
    want = job(spark, whole)
    if job is news.news_document_table:
        ids = [r["idx"] for r in got.collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))
        got, want = got.select("items"), want.select("items")
    assert_same_rows(spark_rows(got), spark_rows(want))
