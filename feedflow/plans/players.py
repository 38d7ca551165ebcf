"""Player-count feed: recorded count requests to keyed count records, hourly summaries and forecasts.

A status-200 body is ``{"response": {"player_count": N}}``.  A failed request
reports 0 (and keeps its status beside the count); an unreadable success
fails its whole run, as the reading job raises on it.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions import json as J
from feedflow.functions.buckets import utc_floor
from feedflow.functions.keys import message_key
from feedflow.functions.time import stamp_zoned
from feedflow.operators.ordered import lookup_join
from feedflow.operators.responses import body_failure, distinct_requests, drop_failed_runs, failed_runs
from feedflow.session import run_dir
from feedflow.sinks.topic import TopicSink
from feedflow.sources.tables import read_table, stream_table
from feedflow.streaming.windows import closed_windows

COUNT_TOPIC = "topic_currPlayer"
RUN_ZONE = "Asia/Seoul"


def with_counts(polls: DataFrame) -> DataFrame:
    """Add ``failed`` and ``player_count`` to count responses (body parsed once).

    ``failed``: status 200 and the body is not JSON or ``response`` is null.
    ``player_count``: null when failed; 0 when the status is not 200 (or
    absent) or ``response`` / ``player_count`` is absent; null when
    ``player_count`` is JSON null; else the integer.
    """
    df = polls.withColumn("_v", J.parse(F.col("body")))
    v, status = F.col("_v"), F.col("status")
    failed = F.coalesce(body_failure(status, v), F.lit(False))
    pc = J.get(v, "$.response.player_count")
    count = (F.when(failed, F.lit(None))
             .when(status.isNull() | (status != 200), F.lit(0))
             .when(pc.isNull(), F.lit(0))
             .otherwise(J.as_int(pc))).cast("bigint")
    return df.withColumn("failed", failed).withColumn("player_count", count).withColumn("_reading", J.as_int(pc)).drop("_v")


def readings(polls: DataFrame) -> DataFrame:
    """Readable counts: distinct requests with status 200 and an integer ``response.player_count``."""
    # The body is parsed in the scan and dropped, so only narrow rows are shuffled.
    df = distinct_requests(with_counts(polls.filter(F.col("status") == 200)).drop("body", "error"))
    return df.filter(F.col("_reading").isNotNull()).withColumn("reading", F.col("_reading"))


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "count_polls")


def _tracked(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_titles").filter(F.col("tracked")).select("appid", F.col("title").alias("game"))


def player_count_source(spark: SparkSession, root: str) -> DataFrame:
    """One count per recorded request: 0 for failed requests, null and flagged for unreadable successes."""
    df = distinct_requests(with_counts(_polls(spark, root)).drop("body", "error"))
    return df.select("request_id", "run_id", "appid", "status", "failed", "player_count")


def dimension_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each request of a tracked game paired with the game's configured name."""
    df = distinct_requests(_polls(spark, root).select("request_id", "appid"))
    return lookup_join(df, _tracked(spark, root), "appid").select("request_id", "appid", "game")


def _count_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    df = lookup_join(with_counts(_polls(spark, root)), _tracked(spark, root), "appid")
    # Only failed responses keep their bodies in a shuffle, for the reason.
    bad = failed_runs(distinct_requests(df.filter("failed")), F.col("failed"), "appid")
    good = distinct_requests(drop_failed_runs(df.drop("body", "error"), F.col("failed")))
    rows = good.select("run_id", "request_id", "appid", "game", "status", "player_count",
                       stamp_zoned(F.col("run_started_at"), RUN_ZONE).alias("timestamp"))
    return rows, bad


def player_counts(spark: SparkSession, root: str) -> DataFrame:
    """One count per tracked game per run, Seoul-stamped; a run with an unreadable success gives nothing."""
    return _count_records(spark, root)[0]


def player_count_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs the player-count job fails, with their first failing request."""
    return _count_records(spark, root)[1]


def count_messages(rows: DataFrame) -> DataFrame:
    """Keyed topic records: key the game name as UTF-8, value ``{game, player_count, timestamp}``."""
    value = J.to_json_keep_nulls(F.struct("game", "player_count", "timestamp"))
    return rows.select(message_key(F.col("game")).alias("key"), value.alias("value"))


def publish_player_counts(spark: SparkSession, root: str, sink: TopicSink) -> DataFrame:
    """Publish each run's counts keyed by game name; returns what became of each message."""
    msgs = count_messages(player_counts(spark, root))
    return sink.publish(msgs, F.col("key"), F.col("value"))


def stamp_zoned_runs(spark: SparkSession, root: str) -> DataFrame:
    """One Asia/Seoul ISO-8601 stamp per run, taken before its first request, ending in +09:00."""
    runs = _polls(spark, root).groupBy("run_id").agg(F.min("run_started_at").alias("run_started_at"))
    return runs.select("run_id", stamp_zoned(F.col("run_started_at"), RUN_ZONE).alias("stamp"))


def hourly(readings_df: DataFrame) -> DataFrame:
    """Per game and UTC hour: samples, min, max and mean count."""
    return readings_df.groupBy("appid", utc_floor(F.col("polled_at"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("reading").alias("min_count"),
        F.max("reading").alias("max_count"), F.avg("reading").alias("avg_count"))


def player_count_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Readable player counts summarised per game and UTC hour."""
    return hourly(readings(_polls(spark, root)))


def player_count_window_stream(spark: SparkSession, root: str, lateness: timedelta | None = None,
                               work: str | None = None) -> DataFrame:
    """Stream count responses into ten-minute windows per game, repeated request ids counted once.

    Streaming ``dropDuplicates`` keeps the seen request ids in the state store
    across micro-batches and restarts. Late rows land in their own window;
    ``lateness``, the longest delay of a row, holds back windows still open.
    """
    polls = stream_table(spark, root, "count_polls").filter(F.col("status") == 200)
    df = with_counts(polls).select("request_id", "appid", "polled_at", "_reading").dropDuplicates(["request_id"])
    measures = {"readings": (F.count(F.lit(1)), F.sum), "max_count": (F.max("_reading"), F.max),
                "total": (F.sum("_reading"), F.sum)}
    windows = closed_windows(spark, df.filter(F.col("_reading").isNotNull()), "count_windows",
                             work or run_dir(spark, "count-windows"), "appid", "10 minutes", measures, lateness=lateness)
    return windows.select("appid", "window_start", "readings", "max_count", (F.col("total") / F.col("readings")).alias("avg_count"))


# Daily harmonics used by the forecast: intercept, then sin/cos of 1x and 2x the day frequency.
FORECAST_HARMONICS = 2


def _design(day_fraction):
    """Regressors of the daily profile at a time of day (fraction of a UTC day)."""
    angle = F.lit(2 * math.pi) * day_fraction
    cols = [F.lit(1.0)]
    for k in range(1, FORECAST_HARMONICS + 1):
        cols += [F.sin(angle * k), F.cos(angle * k)]
    return cols


def _solve_profiles(stats: DataFrame, n: int) -> DataFrame:
    """Solve each game's normal equations (a small n x n system) on the executors."""
    import numpy as np
    import pandas as pd

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        xtx = np.array([[row[f"xx_{min(a, b)}_{max(a, b)}"] for b in range(n)] for a in range(n)], dtype=float)
        xty = np.array([row[f"xy_{a}"] for a in range(n)], dtype=float)
        beta = np.linalg.lstsq(xtx + 1e-9 * np.eye(n), xty, rcond=None)[0]
        return pd.DataFrame({"appid": [int(row["appid"])], **{f"b_{a}": [float(beta[a])] for a in range(n)}})

    schema = "appid bigint, " + ", ".join(f"b_{a} double" for a in range(n))
    return stats.groupBy("appid").applyInPandas(solve, schema)


def player_count_forecast(spark: SparkSession, root: str, test_days: int = 7) -> DataFrame:
    """Hourly player-count forecasts for tracked games over the last ``test_days`` of data.

    The test span is the ``test_days`` before the latest reading, and the model
    sees only readings before it.  Per game, log counts are regressed on
    daily harmonics of the UTC time of day.  The regression is distributed:
    the normal-equation sums are a grouped aggregate (one small row per game),
    each game's system is solved in a grouped pandas step over that one row,
    and forecasts are the fitted profile at each test hour's mean reading
    time.  Only the latest reading time reaches the driver.
    """
    r = readings(_polls(spark, root))
    t_max = r.agg(F.max("polled_at")).first()[0]
    if t_max is None:
        return spark.createDataFrame([], "appid bigint, hour timestamp, forecast double")
    test_start = F.lit(t_max) - F.expr(f"INTERVAL {test_days} DAYS")
    r = lookup_join(r, _tracked(spark, root).select("appid"), "appid")
    day_fraction = F.pmod(F.unix_micros(F.col("polled_at")), F.lit(86_400_000_000)) / F.lit(86_400_000_000.0)
    xs = _design(day_fraction)
    n = len(xs)
    train = r.filter(F.col("polled_at") < test_start).select(
        "appid", F.log1p(F.greatest(F.col("reading"), F.lit(0)).cast("double")).alias("y"),
        *[x.alias(f"x_{a}") for a, x in enumerate(xs)])
    sums = [F.sum(F.col(f"x_{a}") * F.col(f"x_{b}")).alias(f"xx_{a}_{b}") for a in range(n) for b in range(a, n)]
    sums += [F.sum(F.col(f"x_{a}") * F.col("y")).alias(f"xy_{a}") for a in range(n)]
    coef = _solve_profiles(train.groupBy("appid").agg(*sums), n)
    test = r.filter(F.col("polled_at") >= test_start).groupBy("appid", utc_floor(F.col("polled_at"), 3600).alias("hour")).agg(
        F.avg(F.unix_micros(F.col("polled_at"))).alias("_t"))
    tf = F.pmod(F.col("_t"), F.lit(86_400_000_000.0)) / F.lit(86_400_000_000.0)
    fit = sum((F.col(f"b_{a}") * x for a, x in enumerate(_design(tf))), F.lit(0.0))
    out = test.join(coef, "appid", "left").select("appid", "hour", F.expm1(fit).alias("forecast"))
    return out


def forecast_error(spark: SparkSession, root: str, forecasts: DataFrame) -> float:
    """Mean absolute percentage error of forecasts against each hour's mean reading (zero hours skipped)."""
    actual = hourly(readings(_polls(spark, root))).select("appid", "hour", "avg_count")
    j = forecasts.join(actual, ["appid", "hour"]).filter(F.col("avg_count") != 0)
    return j.agg(F.avg(F.abs(F.col("forecast") - F.col("avg_count")) / F.col("avg_count"))).first()[0]


# Reference SQL (DuckDB dialect, one view per recorded table) stating what
# the hourly summary returns; the tests compare the Spark job with it.
HOURLY_PLAYER_COUNTS_SQL = """
WITH readings AS (
    SELECT DISTINCT request_id, appid, polled_at,
           TRY_CAST(doc ->> '$.response.player_count' AS BIGINT) AS player_count
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM count_polls)
    WHERE status = 200 AND json_type(doc, '$.response.player_count') IN ('BIGINT', 'UBIGINT')
)
SELECT appid, date_trunc('hour', polled_at) AS hour, count(*) AS samples,
       min(player_count) AS min_count, max(player_count) AS max_count, avg(player_count) AS avg_count
FROM readings
WHERE player_count IS NOT NULL
GROUP BY 1, 2
"""

COUNT_READINGS_SQL = """
WITH r AS (
    SELECT DISTINCT request_id, run_id, appid, run_started_at, status, CASE WHEN json_valid(body) THEN body END AS doc
    FROM count_polls
),
typed AS (
    SELECT request_id, run_id, appid, run_started_at, status,
           COALESCE(status = 200 AND (doc IS NULL OR json_type(doc, '$.response') = 'NULL'), false) AS failed,
           json_type(doc, '$.response.player_count') AS kind,
           TRY_CAST(doc ->> '$.response.player_count' AS BIGINT) AS n
    FROM r
)
SELECT request_id, run_id, appid, run_started_at, status, failed,
       CASE WHEN failed THEN NULL
            WHEN status IS NULL OR status <> 200 THEN 0
            WHEN kind IS NULL THEN 0
            WHEN kind = 'NULL' THEN NULL
            WHEN kind IN ('BIGINT', 'UBIGINT') THEN n END AS player_count
FROM typed
"""

PLAYER_COUNT_READINGS_SQL = f"""
SELECT request_id, run_id, appid, status, failed, player_count FROM ({COUNT_READINGS_SQL})
"""

TRACKED_GAME_REQUESTS_SQL = """
SELECT DISTINCT c.request_id, c.appid, g.title AS game
FROM count_polls c JOIN game_titles g ON g.appid = c.appid AND g.tracked
"""

TRACKED_PLAYER_COUNTS_SQL = f"""
WITH tracked AS (
    SELECT r.*, g.title AS game
    FROM ({COUNT_READINGS_SQL}) r JOIN game_titles g ON g.appid = r.appid AND g.tracked
),
failed_runs AS (SELECT DISTINCT run_id FROM tracked WHERE failed)
SELECT run_id, request_id, appid, game, status, player_count,
       strftime(timezone('Asia/Seoul', run_started_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(run_started_at) % 1000000 = 0 THEN ''
               ELSE '.' || lpad(CAST(epoch_us(run_started_at) % 1000000 AS VARCHAR), 6, '0') END
       || '+09:00' AS timestamp
FROM tracked
WHERE run_id NOT IN (SELECT run_id FROM failed_runs)
"""

RUN_STAMPS_SQL = """
SELECT DISTINCT run_id,
       strftime(timezone('Asia/Seoul', run_started_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(run_started_at) % 1000000 = 0 THEN ''
               ELSE '.' || lpad(CAST(epoch_us(run_started_at) % 1000000 AS VARCHAR), 6, '0') END
       || '+09:00' AS stamp
FROM count_polls
"""
