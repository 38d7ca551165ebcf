"""Table merges: applying batches one at a time equals one merge of everything,
and applying a batch again changes nothing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedflow.operators.responses import latest_per_key
from feedflow.plans import news, prices, profiles
from feedflow.sinks.tables import TableSink
from feedflow.streaming.dedup import winners
from feedflow.streaming.updates import UpdateTable
from helpers import assert_same_rows, spark_rows, write_tables


def _split(spark, src: str, table: str, dst, key) -> list[str]:
    """Write each distinct value of ``key`` as its own folder of ``table``; returns them in order."""
    df = spark.read.parquet(f"{src}/{table}.parquet").withColumn("_k", key)
    roots = []
    for (k,) in sorted(df.select("_k").distinct().collect()):
        root = f"{dst}/{k}"
        df.filter(F.col("_k") == k).drop("_k").write.parquet(f"{root}/{table}.parquet")
        roots.append(root)
    return roots


def _materialize(spark, df, path):
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_item_table_merged_in_interleaved_batches(spark, sf001, tmp_path):
    # Every sixth day forms a batch, so each batch brings days older than those merged before.
    days = _split(spark, sf001, "news_responses", tmp_path / "days", F.dayofyear("polled_at") % 6)
    assert len(days) > 1
    table = merged = None
    for i, root in enumerate(days):
        table = _materialize(spark, news.news_item_latest(spark, root, current=table, merged=merged), f"{tmp_path}/t{i}")
        merged = spark.read.parquet(*[f"{d}/news_responses.parquet" for d in days[:i + 1]]).select("request_id")
    once = news.news_item_latest(spark, sf001)
    assert_same_rows(spark_rows(table), spark_rows(once))
    again = news.news_item_latest(spark, days[0], current=table, merged=merged)
    assert_same_rows(spark_rows(again), spark_rows(table))


def test_current_prices_ignore_older_ticks(spark, sf001, tmp_path):
    # Earlier and later halves of the polls (a window over the small test table).
    halves = _split(spark, sf001, "ticker_polls", tmp_path / "halves",
                    F.ntile(2).over(Window.orderBy("polled_at", "poll_id")))
    table = None
    for i, root in enumerate(reversed(halves)):  # newer ticks first, older ones after
        table = _materialize(spark, prices.price_latest_merge(spark, root, current=table), f"{tmp_path}/p{i}")
    assert_same_rows(spark_rows(table), spark_rows(prices.price_latest_merge(spark, sf001)))
    again = prices.price_latest_merge(spark, halves[0], current=table)
    assert_same_rows(spark_rows(again), spark_rows(table))


def test_current_profiles_ignore_older_probes(spark, sf001, tmp_path):
    runs = _split(spark, sf001, "profile_probes", tmp_path / "runs", (F.col("run_id") % 3).cast("int"))
    table = None
    for i, root in enumerate(reversed(runs)):
        table = _materialize(spark, profiles.profile_current_merge(spark, root, current=table), f"{tmp_path}/c{i}")
    assert_same_rows(spark_rows(table), spark_rows(profiles.profile_current_merge(spark, sf001)))


def test_name_history_merged_in_interleaved_batches(spark, sf001, tmp_path):
    # Every fifth run forms a batch, so each batch brings names older than those merged before.
    runs = _split(spark, sf001, "profile_probes", tmp_path / "runs", F.col("run_id") % 5)
    assert len(runs) > 1
    table = seen = None
    for i, root in enumerate(runs):
        merged = profiles.profile_history(spark, root, current=table, sightings=seen)
        table = _materialize(spark, merged, f"{tmp_path}/h{i}")
        names = profiles.name_sightings(spark, root)
        seen = _materialize(spark, names if seen is None else seen.union(names), f"{tmp_path}/s{i}")
    assert_same_rows(spark_rows(table), spark_rows(profiles.profile_history(spark, sf001)))


def test_responses_at_one_time_merge_alike_in_any_order(spark, tmp_path):
    """Two made-up responses at the same instant; the one with the higher request id is the newer."""
    at = dt.datetime(2024, 1, 1)
    for i in (3, 5):
        item = json.dumps({"appnews": {"newsitems": [{"gid": "g", "title": f"title {i}"}]}})
        player = json.dumps({"response": {"players": [{"personaname": f"name {i}"}]}})
        write_tables(spark, tmp_path / str(i), {
            "news_responses": ([(i, 1, at, 200, item)], "request_id long, appid long, polled_at timestamp, status int, body string"),
            "profile_probes": ([(i, 1, 7, at, 200, player)], "request_id long, run_id long, account_id long, polled_at timestamp, status int, body string")})
    for order in ((3, 5), (5, 3)):
        items = people = merged = None
        for i in order:
            root = f"{tmp_path}/{i}"
            items = news.news_item_latest(spark, root, items, merged, keep_request=True)
            merged = spark.createDataFrame([(j,) for j in order[:order.index(i) + 1]], "request_id long")
            people = profiles.profile_current_merge(spark, root, people, keep_request=True)
        assert [(r.title, r.responses, r.request_id) for r in items.collect()] == [("title 5", 2, 5)]
        assert [(r.personaname, r.request_id) for r in people.collect()] == [("name 5", 5)]


def test_a_compacted_table_reads_the_same(spark, tmp_path):
    sink = TableSink("t", folder=str(tmp_path), idempotent=True)
    tables = [UpdateTable(sink, ["k"], lambda df: winners(df, ["k"], ["at"])), UpdateTable(sink, ["k"], lambda df: latest_per_key(df, ["k"], ["batch_id"]))]
    for table, pick in zip(tables, (min, lambda rows: rows[-1]), strict=True):
        updates = {}
        for batch in range(9):
            rows = [(k, (k * 7 + batch * 5) % 11 + batch / 100) for k in range(batch % 3, 20, 2)]
            for k, at in rows:
                updates.setdefault(k, []).append(at)
            sink.write_batch(spark.createDataFrame(rows, "k int, at double"), batch)
            if batch == 4:  # cut short: a snapshot without its mark
                spark.createDataFrame([(1, 99.0, 4)], "k int, at double, batch_id int").write.mode("overwrite").parquet(f"{table.folder}/upto=4")
            if batch in (2, 4, 7):
                want = {k: pick(v) for k, v in updates.items()}
                assert {r.k: r["at"] for r in table.read(spark).collect()} == want
                assert table.compact(spark) and not table.compact(spark)
            assert {r.k: r["at"] for r in table.read(spark).collect()} == {k: pick(v) for k, v in updates.items()}
        sink = TableSink("u", folder=str(tmp_path), idempotent=True)
        tables[1].sink = sink
