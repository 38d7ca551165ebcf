"""Reports on what keeps players: how many return to a game, and what its news brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions.buckets import epoch_day
from feedflow.plans.activity import account_game_records
from feedflow.plans.news import LATEST_NEWS_ITEMS_SQL, news_item_latest
from feedflow.plans.players import readings
from feedflow.sources.tables import read_table

DAY = 86_400


def game_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per game and weekly cohort of new players, how many play again in each later week.

    An account joins in the week (from Monday, UTC) of its earliest record for the
    game. Re-sent and late records change nothing but their own week. Accounts are
    shuffled once, each with the few weeks in which it played.
    """
    # Weeks since the one that began on Monday, 29 December 1969.
    week = F.floor((F.floor(F.unix_micros("timestamp") / (DAY * 1_000_000)) + 3) / 7).cast("int")
    played = account_game_records(spark, root).select("appid", "account_id", week.alias("week"))
    weeks = played.groupBy("appid", "account_id").agg(F.collect_set("week").alias("weeks"))
    joined = F.array_min("weeks")
    returns = weeks.select("appid", joined.alias("joined"), F.explode("weeks").alias("week"))
    counts = returns.groupBy("appid", "joined", (F.col("week") - F.col("joined")).alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("accounts"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("accounts"))).over(Window.partitionBy("appid", "joined"))
    return counts.withColumn("cohort_size", size).select(
        "appid", F.date_from_unix_date(F.col("joined") * 7 - 3).alias("cohort_week"), "weeks_later", "accounts", "cohort_size",
        (F.col("accounts") / F.col("cohort_size")).alias("share"))


def news_player_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per news item, its game's mean player count in the 24 hours before and after it appeared.

    Items without readings on both sides are left out. Items and readings meet by
    game and day, so that a game with many readings is spread over its days.
    """
    items = news_item_latest(spark, root).select("gid", "appid", "title", "date").filter(
        F.col("appid").isNotNull() & epoch_day(F.col("date")).isNotNull())
    near = items.withColumn("day", F.explode(F.array(*[F.floor(F.col("date") / DAY) + d for d in (-1, 0, 1)])))
    counts = readings(read_table(spark, root, "count_polls")).select(
        "appid", F.unix_micros("polled_at").alias("at"), "reading").withColumn("day", F.floor(F.col("at") / (DAY * 1_000_000)))
    since = F.col("at") - F.col("date") * 1_000_000
    before, after = (since < 0) & (since >= -DAY * 1_000_000), (since >= 0) & (since < DAY * 1_000_000)
    sides = near.join(counts, ["appid", "day"]).groupBy("gid", "appid", "title", "date").agg(
        F.count_if(before).alias("readings_before"), F.count_if(after).alias("readings_after"),
        F.avg(F.when(before, F.col("reading"))).alias("avg_before"), F.avg(F.when(after, F.col("reading"))).alias("avg_after"))
    return sides.filter((F.col("readings_before") > 0) & (F.col("readings_after") > 0)).select(
        "gid", "appid", "title", F.timestamp_seconds("date").alias("published_at"), "readings_before", "readings_after",
        "avg_before", "avg_after", F.try_divide("avg_after", "avg_before").alias("ratio"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per recorded table) stating what
# the reports return; the tests compare the Spark jobs with it.
# --------------------------------------------------------------------------

GAME_RETENTION_SQL = """
WITH recs AS (
    SELECT "timestamp", CASE WHEN json_valid(t) THEN t END AS v
    FROM (SELECT *, TRY(decode(value)) AS t FROM activity_topic)
),
played AS (
    SELECT DISTINCT TRY_CAST(v ->> '$.appid' AS BIGINT) AS appid, TRY_CAST(v ->> '$.account_id' AS BIGINT) AS account_id,
           CAST(date_trunc('week', "timestamp") AS DATE) AS week
    FROM recs
    WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.appid') IN ('BIGINT', 'UBIGINT')
      AND json_type(v, '$.account_id') IN ('BIGINT', 'UBIGINT')
),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY appid, account_id) AS cohort_week FROM played),
sizes AS (SELECT appid, cohort_week, count(DISTINCT account_id) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT appid, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS accounts, cohort_size,
       count(*) / cohort_size AS share
FROM cohorts JOIN sizes USING (appid, cohort_week)
GROUP BY appid, cohort_week, week, cohort_size
"""

NEWS_PLAYER_IMPACT_SQL = f"""
WITH readings AS (
    SELECT DISTINCT request_id, appid, polled_at, TRY_CAST(doc ->> '$.response.player_count' AS BIGINT) AS reading
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM count_polls)
    WHERE status = 200 AND json_type(doc, '$.response.player_count') IN ('BIGINT', 'UBIGINT')
),
items AS (SELECT gid, appid, title, make_timestamp(date * 1000000) AS published_at FROM ({LATEST_NEWS_ITEMS_SQL}) WHERE date IS NOT NULL),
sides AS (
    SELECT gid, i.appid, title, published_at,
           count(*) FILTER (polled_at < published_at) AS readings_before, count(*) FILTER (polled_at >= published_at) AS readings_after,
           avg(reading) FILTER (polled_at < published_at) AS avg_before, avg(reading) FILTER (polled_at >= published_at) AS avg_after
    FROM items i JOIN readings r ON i.appid = r.appid
        AND polled_at >= published_at - INTERVAL 24 HOUR AND polled_at < published_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT *, avg_after / nullif(avg_before, 0) AS ratio FROM sides WHERE readings_before > 0 AND readings_after > 0
"""
