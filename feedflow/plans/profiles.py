"""Profile feed: probes of account ids to profile tables, name history and the discovery crawl.

A status-200 body is ``{"response": {"players": [profile, ...]}}``; a probe is
a hit when that array is non-empty.  Two crawls produce the probes:

* the snapshot job probes a fixed budget of ids each run and publishes every
  profile it gets, so an id recurs across runs;
* the discovery job walks ids downward in pages of ten hits, each page
  resuming at the previous page's last hit, and publishes each new id once.

Everything is grouped by account id or run id (hash shuffles whose partial
aggregation sends one candidate per key per task), except the descending
rank of hits, which uses the distributed ``global_rank``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.functions import json as J
from feedflow.functions.keys import fill_template
from feedflow.functions.time import format_epoch as render_epoch
from feedflow.operators.ordered import global_rank, running_max_before, running_sum_before
from feedflow.operators.responses import (
    body_failure, distinct_requests, failed_runs, first_per_key as pick_first,
    is_profile_hit, latest_per_key, players_of,
)
from feedflow.plans.requests import fetch
from feedflow.session import run_dir
from feedflow.sinks.topic import TopicSink
from feedflow.sources.tables import read_landed, read_table

# Hits per discovery page; each page after the first resumes at the previous
# page's last hit, so it brings QUOTA - 1 new ones.
QUOTA = 10
# Pages that a step of the crawl is to fill, and ids that it asks about at most;
# a crawl over recorded probes makes its steps longer where it would need more than these.
CRAWL_PAGES, CRAWL_PROBES, RECORDED_STEPS = 2000, 10_000_000, 4
# Ids that are put in order by one task.
SHORT_LIST = 20_000
SNAPSHOT_TOPIC = "user_profiles"
DISCOVERY_TOPIC = "user_discovery"


def _probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_probes")


def hit_rows(probes: DataFrame) -> DataFrame:
    """Probe rows that returned a profile, with the first profile as a variant.

    The plain status test comes first so it reaches the Parquet scan. The first
    player is exploded, since a filter on the parsed body would parse it again.
    """
    players = F.slice(players_of(J.parse(F.col("body"))), 1, 1)
    df = probes.filter(F.col("status") == 200).select("*", F.posexplode_outer(players).alias("_pos", "profile"))
    return df.filter(F.col("_pos").isNotNull()).drop("_pos")


def skip_failed(spark: SparkSession, root: str) -> DataFrame:
    """Profile responses whose status is exactly 200, repeats kept."""
    return _probes(spark, root).filter(F.col("status") == 200).select("request_id", "run_id", "account_id", "polled_at", "body")


def explode_players(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each readable response's players array, element as JSON text."""
    df = distinct_requests(_probes(spark, root).filter(F.col("status") == 200))
    df = df.select("request_id", J.parse(F.col("body")).alias("v")).filter(F.col("v").isNotNull())
    df = df.select("request_id", players_of(F.col("v")).alias("players"))
    out = df.select("request_id", F.posexplode_outer("players").alias("pos", "player")).filter(F.col("pos").isNotNull())
    return out.select("request_id", F.col("pos").cast("int"), J.text_of(F.col("player")).alias("player"))


def format_profile_times(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Creation and last-logoff times of each response's first profile as ``yyyy/MM-dd HH:mm:ss`` in ``zone``."""
    df = _probes(spark, root).filter(F.col("status") == 200)
    df = df.select("request_id", players_of(J.parse(F.col("body"))).alias("players"))
    df = df.filter(F.size("players") > 0).select("request_id", F.get("players", 0).alias("p"))
    p = F.col("p")
    return distinct_requests(df.select(
        "request_id",
        render_epoch(J.as_int(J.get(p, "$.timecreated")), zone).alias("created"),
        render_epoch(J.as_int(J.get(p, "$.lastlogoff")), zone).alias("lastlogoff"),
    ))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The first hit per account (polled_at, then request_id); later responses never replace it."""
    hits = hit_rows(_probes(spark, root)).withColumn("profile", J.text_of(F.col("profile")))
    out = pick_first(hits, ["account_id"], ["polled_at", "request_id"], ["request_id", "polled_at", "profile"])
    return out.select("account_id", "request_id", "polled_at", "profile")


def profile_fields(hits: DataFrame) -> DataFrame:
    """Typed profile columns of hit rows."""
    p = F.col("profile")
    return hits.select(
        "account_id", "request_id", "polled_at",
        J.as_str(J.get(p, "$.personaname")).alias("personaname"),
        J.as_int(J.get(p, "$.personastate")).try_cast("int").alias("personastate"),
        J.as_int(J.get(p, "$.lastlogoff")).alias("lastlogoff"),
        J.as_str(J.get(p, "$.loccountrycode")).alias("loccountrycode"),
    )


PROFILE_COLUMNS = ["personaname", "personastate", "lastlogoff", "loccountrycode", "updated_at"]


def current_profiles(hits: DataFrame) -> DataFrame:
    """One current row per account: the newest hit by (polled_at, request_id), with its ``request_id``."""
    rows = profile_fields(hits).withColumnRenamed("polled_at", "updated_at")
    return latest_per_key(rows, ["account_id"], ["updated_at", "request_id"], [*PROFILE_COLUMNS, "request_id"])


def merge_profiles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert profile rows keyed by account_id; an older row never overwrites a newer one.

    Of two responses at one time the one with the higher ``request_id`` is newer; a row
    stored without one gives way.
    """
    both = current.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(both, ["account_id"], ["updated_at", "request_id"], [*PROFILE_COLUMNS, "request_id"])


def profile_current_merge(spark: SparkSession, root: str, current: DataFrame | None = None, keep_request: bool = False) -> DataFrame:
    """Current profile per account: the newest hit of every account upserted into
    ``current`` (empty when not given); an older response never overwrites a newer one.

    A table that is to be merged into keeps the ``request_id`` behind each row
    (``keep_request``), so that responses at one time merge alike in any order."""
    newest = current_profiles(hit_rows(_probes(spark, root)))
    merged = newest if current is None else merge_profiles(current, newest)
    return merged if keep_request else merged.drop("request_id")


def name_periods(rows: DataFrame) -> DataFrame:
    """Validity periods of a constant ``personaname`` per account.

    ``rows``: ``(account_id, personaname, polled_at, request_id)``.  A row
    starts a period when its name differs (null-safe) from the previous row's;
    the period runs until the next start.  The windows partition by account,
    whose probes are bounded by the number of crawl runs.
    """
    w = Window.partitionBy("account_id").orderBy("polled_at", "request_id")
    prev = F.lag(F.struct(F.lit(1).alias("x"), F.col("personaname").alias("n"))).over(w)
    starts = rows.withColumn("_prev", prev).filter(F.col("_prev").isNull() | ~F.col("_prev.n").eqNullSafe(F.col("personaname")))
    ws = Window.partitionBy("account_id").orderBy("polled_at", "request_id")
    return starts.select(
        "account_id", "personaname", F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(ws).alias("valid_to"),
    )


def name_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Every display name that a probe found: what a stored history is rebuilt from."""
    return profile_fields(hit_rows(_probes(spark, root))).select("account_id", "personaname", "polled_at", "request_id")


def profile_history(spark: SparkSession, root: str, current: DataFrame | None = None,
                    sightings: DataFrame | None = None) -> DataFrame:
    """Display-name history per account as validity periods, merged into ``current``
    (the stored history) when given, with the name ``sightings`` it was made from."""
    rows = name_sightings(spark, root)
    if current is None:
        return name_periods(rows)
    return merge_history(current, sightings, rows)


def merge_history(history: DataFrame, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge name sightings, late ones included, into a period table.

    ``stored`` holds the sightings behind ``history``. Accounts with new
    sightings are rebuilt from all of theirs, since a late name may split a
    period; other accounts keep their rows. A batch merged again changes nothing.
    """
    touched = new.select("account_id").distinct()
    rows = stored.join(touched, "account_id", "left_semi").unionByName(new).dropDuplicates(["account_id", "request_id"])
    return history.join(touched, "account_id", "left_anti").unionByName(name_periods(rows))


def extend_seen(spark: SparkSession, root: str) -> DataFrame:
    """The seen set grown with every discovered id, each with its earliest sighting."""
    seen = read_table(spark, root, "seen_accounts").select("account_id", "first_seen_at")
    hits = hit_rows(_probes(spark, root)).select("account_id", F.col("polled_at").alias("first_seen_at"))
    return seen.unionByName(hits).groupBy("account_id").agg(F.min("first_seen_at").alias("first_seen_at"))


def exclude_seen(spark: SparkSession, root: str) -> DataFrame:
    """Discovered account ids not yet published."""
    seen = read_table(spark, root, "seen_accounts").select("account_id")
    hits = hit_rows(_probes(spark, root)).select("account_id").distinct()
    return hits.join(seen, "account_id", "left_anti")


# --------------------------------------------------------------------------
# Snapshot runs.
# --------------------------------------------------------------------------

def _snapshot(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(profiles, failed runs). Only profiles, or failures, are shuffled to drop copies and failed runs."""
    df = _probes(spark, root).filter(F.col("status") == 200).withColumn("_v", J.parse(F.col("body")))
    failed = F.coalesce(body_failure(F.col("status"), F.col("_v")), F.lit(False))
    bad = failed_runs(distinct_requests(df.filter(failed)), F.lit(True), "account_id")
    items = df.select("run_id", "request_id", "account_id", F.posexplode_outer(players_of(F.col("_v"))).alias("player_pos", "p"))
    rows = items.filter(F.col("player_pos").isNotNull()).select(
        "run_id", "request_id", "account_id", F.col("player_pos").cast("int"),
        J.text_value(J.get(F.col("p"), "$.userid")).alias("userid"), J.text_of(F.col("p")).alias("profile"),
    )
    return rows.join(bad.select("run_id"), "run_id", "left_anti").dropDuplicates(["request_id", "player_pos"]), bad


def profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every profile of every snapshot run, unchanged, no dedup across runs."""
    return _snapshot(spark, root)[0]


def profile_snapshot_failed_runs(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(spark, root)[1]


def skip_empty(spark: SparkSession, root: str) -> DataFrame:
    """Profiles published per snapshot run; runs publishing nothing are left out."""
    return profile_snapshot(spark, root).groupBy("run_id").agg(F.count(F.lit(1)).alias("profiles"))


def publish_snapshot(spark: SparkSession, root: str, sink: TopicSink) -> DataFrame:
    """Publish each snapshot profile unkeyed; returns what became of each. A run without profiles sends nothing."""
    return sink.publish(profile_snapshot(spark, root), None, F.col("profile"))


# --------------------------------------------------------------------------
# The discovery crawl: earliest outcome per id, descending hit ranks, pages.
# --------------------------------------------------------------------------

def probe_outcomes(probes: DataFrame) -> DataFrame:
    """Per probed id, its earliest row (polled_at, request_id): ``account_id, status, hit``.

    Bodies are parsed where they lie, so only a flag per id is shuffled.
    """
    flags = probes.select("account_id", "polled_at", "request_id", "status",
                          is_profile_hit(F.col("status"), J.parse(F.col("body"))).alias("hit"))
    return pick_first(flags, ["account_id"], ["polled_at", "request_id"], ["status", "hit"])


def ranked_hits(spark: SparkSession, root: str) -> DataFrame:
    """Ids of hits ranked 1.. descending (distributed rank)."""
    hits = probe_outcomes(_probes(spark, root)).filter(F.col("hit")).select("account_id")
    return global_rank(hits, [F.col("account_id").desc()], rank="rank")


def first_page(rank, quota: int = QUOTA):
    """The first page holding a rank: page r holds ranks r*(q-1)+1 .. r*(q-1)+q."""
    step = quota - 1
    return F.greatest(F.lit(0), F.floor((rank - 2) / step)).cast("long")


def page_rows(ranked: DataFrame, total: int, quota: int = QUOTA) -> DataFrame:
    """One row per (page, rank): a rank r*(q-1)+1 closes page r-1 and opens page r.

    Page r exists only while it holds a rank not on an earlier page, so the
    shared rank opens page r only when a rank after it exists.
    """
    if quota < 2:
        raise ValueError("a page quota below 2 would never advance the cursor")
    step = quota - 1
    k = F.col("rank")
    r = F.floor((k - 1) / step).cast("long")
    shared = (k > 1) & (((k - 1) % step) == 0)
    pages = (F.when(shared & (k < total), F.array(r - 1, r))
             .when(shared, F.array(r - 1))
             .otherwise(F.array(r)))
    return ranked.select(F.explode(pages).alias("page"), k.alias("rank"), "account_id")


def _hit_pages(spark: SparkSession, root: str, quota: int = QUOTA) -> DataFrame:
    ranked = ranked_hits(spark, root)
    total = ranked.count()
    return page_rows(ranked, total, quota)


def quota_pages(spark: SparkSession, root: str) -> DataFrame:
    """The descending hit list cut into overlapping pages of ten."""
    return _hit_pages(spark, root).select("page", "rank", "account_id")


def resumable_quota_scan(spark: SparkSession, root: str, quota: int = QUOTA) -> DataFrame:
    """Per page: hits on it, hits new to it, and the cursor the next page resumes at."""
    pages = _hit_pages(spark, root, quota)
    return pages.groupBy("page").agg(
        F.count(F.lit(1)).alias("hits"),
        (F.count(F.lit(1)) - F.when(F.col("page") > 0, 1).otherwise(0)).alias("new_hits"),
        F.max_by("account_id", "rank").alias("cursor"),
    )


class SeenAccounts:
    """Ids published so far, stored in order, so that a crawl reads only those in its block."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, ids: DataFrame, batch_id: int) -> None:
        """Stores ids under a batch number from 0 on; a batch added again replaces itself."""
        (ids.select("account_id").repartitionByRange("account_id").sortWithinPartitions("account_id")
         .write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}"))

    def within(self, low: int, high: int, batch_id: int) -> DataFrame:
        """Distinct ids from ``low`` to ``high`` of the batches before ``batch_id``."""
        stored = read_landed(self.spark.read.schema("account_id bigint, batch_id int").parquet, self.folder)
        if stored is None:
            return self.spark.createDataFrame([], "account_id bigint")
        return stored.filter(F.col("account_id").between(low, high) & (F.col("batch_id") < batch_id)).select("account_id").distinct()


# Given a table of ``account_id``, returns an ``account_id, status, body`` row for each that was asked about.
Ask = Callable[[DataFrame], DataFrame]


def recorded_profiles(spark: SparkSession, root: str) -> Ask:
    """Looks ids up among the recorded responses, the earliest one of each."""
    def look_up(ids: DataFrame) -> DataFrame:
        low, high = ids.agg(F.min("account_id"), F.max("account_id")).first()
        probes = _probes(spark, root).filter(F.col("account_id").between(low, high))
        return pick_first(probes, ["account_id"], ["polled_at", "request_id"], ["status", "body"])

    return look_up


def fetched_profiles(url: str, **fetch_options) -> Ask:
    """Asks the service about each id; ``url`` holds ``{id}``, and ``fetch_options`` go to ``requests.fetch``."""
    def ask(ids: DataFrame) -> DataFrame:
        wanted = ids.select(F.col("account_id").alias("request_id"), fill_template(url, id=F.col("account_id")).alias("url"))
        return fetch(wanted, **fetch_options).withColumnRenamed("request_id", "account_id")

    return ask


class ProfileCrawl:
    """The discovery crawl, with its cursor, hits and seen set kept in the folder ``work``.

    A step asks about the next block of ids below the cursor, all at once: about every
    number, or only about those in ``ids``, where no others can be hits. The block is as
    long as the hits so far suggest for filling ``pages`` pages, and spans ``probes`` ids
    at most. Hits beyond those pages are kept: they open the next ones, so the pages are
    those of a crawl that asks id by id. The step lands its hits, publishes those not seen
    before, keyed by their id, adds them to the seen set and then stores the cursor. A
    step that was cut short is done again under its number: in a topic folder it replaces
    what it had sent; a live topic may get those records twice.
    """

    def __init__(self, spark: SparkSession, work: str, ask: Ask, start: int, lowest: int, sink: TopicSink | None = None,
                 pages: int = CRAWL_PAGES, probes: int = CRAWL_PROBES, quota: int = QUOTA, ids: DataFrame | None = None):
        if quota < 2:
            raise ValueError("a page quota below 2 would never advance the cursor")
        self.spark, self.work, self.ask, self.start, self.lowest = spark, work, ask, start, lowest
        self.pages, self.probes, self.quota, self.ids = pages, probes, quota, ids
        self.sink = sink or TopicSink(DISCOVERY_TOPIC, folder=f"{work}/topics")
        self.seen = SeenAccounts(spark, f"{work}/seen")

    def progress(self) -> tuple[int, int, int]:
        """The number of the next step (from 1), the next id to ask about, and the hits so far."""
        stored = read_landed(self.spark.read.schema("cursor bigint, hits bigint, step int").json, f"{self.work}/cursor")
        last = None if stored is None else stored.orderBy(F.col("step").desc()).first()
        return (1, self.start, 0) if last is None else (last["step"] + 1, last["cursor"], last["hits"])

    def hits(self) -> DataFrame:
        """Hits of all stored steps: ``account_id, page, profile``, and whether they were ``known`` before."""
        landed = read_landed(self.spark.read.parquet, f"{self.work}/hits")
        if landed is None:
            return self.spark.createDataFrame([], "account_id bigint, page bigint, profile string, known boolean")
        pages = self.spark.read.parquet(f"{self.work}/pages")
        done = landed.filter(F.col("step") < self.progress()[0])
        return done.join(pages, ["step", "account_id"]).select("account_id", "page", "profile", "known")

    def block(self, cursor: int, hits: int) -> int:
        """The lowest id of the next block."""
        want, asked = self.pages * (self.quota - 1), self.start - cursor
        # One hit in ten ids until there is more to go by.
        rate = (hits + 1) / (asked + 10)
        return max(self.lowest, cursor + 1 - min(self.probes, max(1, int(want / rate)), 100 * want))

    def advance(self) -> bool:
        """Does one step; false when no id is left below the cursor."""
        step, cursor, before = self.progress()
        if cursor < self.lowest:
            return False
        low = self.block(cursor, before)
        ids = (self.spark.range(low, cursor + 1).select(F.col("id").alias("account_id")) if self.ids is None
               else self.ids.filter(F.col("account_id").between(low, cursor)))
        answers = self.ask(ids)
        found = hit_rows(answers).select("account_id", J.text_of(F.col("profile")).alias("profile"))
        known = self.seen.within(low, cursor, step).withColumn("known", F.lit(True))
        found.join(known, "account_id", "left").select(
            "account_id", "profile", F.coalesce("known", F.lit(False)).alias("known"),
        ).write.mode("overwrite").parquet(f"{self.work}/hits/step={step}")

        landed = self.spark.read.parquet(f"{self.work}/hits/step={step}")
        # Only ids are put in order; the profiles stay where they are. One task orders a short list sooner.
        number, ids, order = landed.count(), landed.select("account_id"), F.col("account_id").desc()
        ranked = (ids.withColumn("rank", F.row_number().over(Window.orderBy(order))) if number <= SHORT_LIST
                  else global_rank(ids, [order], rank="rank"))
        ranked.select("account_id", first_page(F.col("rank") + before, self.quota).alias("page")).write.mode(
            "overwrite").parquet(f"{self.work}/pages/step={step}")
        new = landed.filter(~F.col("known"))
        self.sink.write(new, F.col("account_id").cast("string"), F.col("profile"), batch_id=step)
        self.seen.add(new, step)
        self.spark.createDataFrame([(low - 1, before + number)], "cursor bigint, hits bigint").coalesce(
            1).write.mode("overwrite").json(f"{self.work}/cursor/step={step}")
        return True


def recorded_crawl(spark: SparkSession, root: str, work: str, **options) -> ProfileCrawl | None:
    """The crawl over the recorded probes, with the ids in ``seen_accounts`` as seen; None without probes.

    Every step reads the probes, so steps are by default long enough for a few to reach the lowest id.
    """
    ids = _probes(spark, root).select("account_id")
    low, high = ids.agg(F.min("account_id"), F.max("account_id")).first()
    if low is None:
        return None
    step = -(-(high - low + 1) // RECORDED_STEPS)
    options = {"pages": max(CRAWL_PAGES, step), "probes": max(CRAWL_PROBES, step)} | options
    crawl = ProfileCrawl(spark, work, recorded_profiles(spark, root), high, low, ids=ids, **options)
    if crawl.progress()[0] == 1:
        crawl.seen.add(read_table(spark, root, "seen_accounts"), 0)
    return crawl


def profile_discovery(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Crawls to the last probed id and returns each profile published, with the first page holding it.

    Called again with the same ``work`` folder, it goes on where it stopped.
    """
    crawl = recorded_crawl(spark, root, work or run_dir(spark, "discovery"))
    if crawl is None:
        return spark.createDataFrame([], "account_id bigint, page bigint, profile string")
    while crawl.advance():
        pass
    return crawl.hits().filter(~F.col("known")).drop("known")


def first_n_hits(spark: SparkSession, root: str, cursor: int | None = None, n: int = QUOTA) -> DataFrame:
    """The ``n`` highest hit ids at or below ``cursor`` (default: the highest probed id)."""
    probes = _probes(spark, root)
    outcomes = probe_outcomes(probes if cursor is None else probes.filter(F.col("account_id") <= cursor))
    top = outcomes.filter(F.col("hit")).select("account_id").orderBy(F.col("account_id").desc()).limit(n)
    w = Window.orderBy(F.col("account_id").desc())
    # The window runs over at most n rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "account_id")


def id_range_scan(spark: SparkSession, root: str, start: int | None = None, n: int = 100) -> DataFrame:
    """A budget of ``n`` ids counting down from ``start``: status and hit of each, probed or not."""
    probes = _probes(spark, root)
    if start is None:
        start = probes.agg(F.max("account_id")).first()[0]
        if start is None:
            return spark.createDataFrame([], "account_id bigint, status int, hit boolean")
    ids = spark.range(start - n + 1, start + 1).select(F.col("id").alias("account_id"))
    outcomes = probe_outcomes(probes.filter(F.col("account_id").between(start - n + 1, start)))
    out = ids.join(outcomes, "account_id", "left")
    return out.select("account_id", "status", F.coalesce("hit", F.lit(False)).alias("hit"))


def id_space_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of never-probed ids between the lowest and highest probed id.

    A gap starts above each probed id whose successor was not probed and ends
    below each probed id whose predecessor was not; the i-th start pairs with
    the i-th end.  Both lists are numbered with the distributed rank, so no
    step sees all ids at once.
    """
    ids = _probes(spark, root).select("account_id").distinct()
    bounds = ids.agg(F.min("account_id").alias("lo"), F.max("account_id").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "gap_high bigint, gap_low bigint, size bigint")
    succ = ids.select((F.col("account_id") - 1).alias("account_id"))
    pred = ids.select((F.col("account_id") + 1).alias("account_id"))
    lows = (ids.filter(F.col("account_id") < bounds["hi"]).join(succ, "account_id", "left_anti")
            .select((F.col("account_id") + 1).alias("gap_low")))
    highs = (ids.filter(F.col("account_id") > bounds["lo"]).join(pred, "account_id", "left_anti")
             .select((F.col("account_id") - 1).alias("gap_high")))
    lows = global_rank(lows, [F.col("gap_low")], rank="i")
    highs = global_rank(highs, [F.col("gap_high")], rank="i")
    gaps = lows.join(highs, "i")
    return gaps.select("gap_high", "gap_low", (F.col("gap_high") - F.col("gap_low") + 1).alias("size"))


def crawl_backfill_plan(spark: SparkSession, root: str, budget: int = 100) -> DataFrame:
    """Ranges of ids that the crawl skipped or that never gave a usable answer, to be probed again.

    An id is settled by a status-200 body whose ``response`` is an object. Each range
    between settled ids is a row, with how many of its ids were never probed, how many
    failed, and the number of the run that begins it when runs take ``budget`` open ids
    each from the top. Only probed ids are handled one by one, so a range may span billions.
    """
    probes = read_table(spark, root, "crawl_probes")
    response = J.get(J.parse(F.col("body")), "$.response")
    settled = F.coalesce((F.col("status") == 200) & J.kind(response).startswith("OBJECT"), F.lit(False))
    ids = probes.select("account_id", settled.alias("settled")).groupBy("account_id").agg(F.max("settled").alias("settled"))
    ends = ids.agg(F.min("account_id").alias("low"), (F.max("account_id") + 1).alias("high")).first()
    if ends["low"] is None:
        return spark.createDataFrame([], "high_id bigint, low_id bigint, never_probed bigint, failed bigint, first_run bigint")
    # An id above all others closes the topmost range.
    ids = ids.unionByName(spark.createDataFrame([(ends["high"], True)], ids.schema))
    ids = ids.withColumn("end", F.when(F.col("settled"), F.col("account_id")))
    ids = running_max_before(ids, None, "account_id", "end", "below")
    ranges = ids.groupBy(F.coalesce("below", F.lit(ends["low"] - 1)).alias("below")).agg(
        F.max("end").alias("above"), F.count_if(~F.col("settled")).alias("failed")).filter("above - below > 1")
    ranges = ranges.withColumns({"open": F.expr("above - below - 1"), "down": -F.col("above")})
    ranges = running_sum_before(ranges, None, "down", "open", "before")
    return ranges.select((F.col("above") - 1).alias("high_id"), (F.col("below") + 1).alias("low_id"),
                         (F.col("open") - F.col("failed")).alias("never_probed"), "failed",
                         F.floor(F.col("before") / budget).cast("bigint").alias("first_run"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, one view per recorded table) stating what
# the profile queries return; the tests compare the Spark jobs with it.
# --------------------------------------------------------------------------

PROFILE_HIT_FIELDS_SQL = """
SELECT account_id, request_id, polled_at,
       CASE WHEN json_type(p, '$.personaname') = 'VARCHAR' THEN p ->> '$.personaname' END AS personaname,
       CASE WHEN json_type(p, '$.personastate') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(p ->> '$.personastate' AS INTEGER) END AS personastate,
       CASE WHEN json_type(p, '$.lastlogoff') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(p ->> '$.lastlogoff' AS BIGINT) END AS lastlogoff,
       CASE WHEN json_type(p, '$.loccountrycode') = 'VARCHAR' THEN p ->> '$.loccountrycode' END AS loccountrycode
FROM (
    SELECT account_id, request_id, polled_at, json_extract(doc, '$.response.players[0]') AS p
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM profile_probes)
    WHERE status = 200 AND json_type(doc, '$.response.players') = 'ARRAY'
      AND json_array_length(CASE WHEN json_type(doc, '$.response.players') = 'ARRAY' THEN doc END, '$.response.players') > 0
)
"""

CURRENT_PROFILES_SQL = f"""
WITH hits AS ({PROFILE_HIT_FIELDS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY polled_at DESC, request_id DESC) AS rn
    FROM hits
)
SELECT account_id, personaname, personastate, lastlogoff, loccountrycode, polled_at AS updated_at
FROM ranked
WHERE rn = 1
"""

DISPLAY_NAME_PERIODS_SQL = f"""
WITH hits AS ({PROFILE_HIT_FIELDS_SQL}),
marked AS (
    SELECT account_id, personaname, polled_at, request_id,
           lag(personaname) OVER w AS prev_name, row_number() OVER w AS rn
    FROM hits
    WINDOW w AS (PARTITION BY account_id ORDER BY polled_at, request_id)
),
starts AS (
    SELECT * FROM marked WHERE rn = 1 OR prev_name IS DISTINCT FROM personaname
)
SELECT account_id, personaname, polled_at AS valid_from,
       lead(polled_at) OVER (PARTITION BY account_id ORDER BY polled_at, request_id) AS valid_to
FROM starts
"""

ID_SPACE_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT account_id FROM profile_probes),
nexts AS (SELECT account_id, lead(account_id) OVER (ORDER BY account_id) AS nxt FROM ids)
SELECT nxt - 1 AS gap_high, account_id + 1 AS gap_low, nxt - account_id - 1 AS size
FROM nexts
WHERE nxt > account_id + 1
"""

UNSEEN_ACCOUNTS_SQL = f"""
SELECT DISTINCT account_id FROM ({PROFILE_HIT_FIELDS_SQL})
WHERE account_id NOT IN (SELECT account_id FROM seen_accounts)
"""

GROWN_SEEN_SET_SQL = f"""
SELECT account_id, min(first_seen_at) AS first_seen_at
FROM (
    SELECT account_id, first_seen_at FROM seen_accounts
    UNION ALL SELECT account_id, polled_at FROM ({PROFILE_HIT_FIELDS_SQL})
)
GROUP BY account_id
"""

EARLIEST_PROBE_OUTCOMES_SQL = """
SELECT account_id, status,
       COALESCE(status = 200 AND json_type(doc, '$.response.players') = 'ARRAY'
                AND json_array_length(CASE WHEN json_type(doc, '$.response.players') = 'ARRAY' THEN doc END,
                                      '$.response.players') > 0, false) AS hit
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
           row_number() OVER (PARTITION BY account_id ORDER BY polled_at, request_id) AS rn
    FROM profile_probes
)
WHERE rn = 1
"""

ID_RANGE_SCAN_SQL = f"""
WITH ids AS (SELECT (SELECT max(account_id) FROM profile_probes) - i AS account_id FROM range(100) r(i))
SELECT ids.account_id, o.status, COALESCE(o.hit, false) AS hit
FROM ids LEFT JOIN ({EARLIEST_PROBE_OUTCOMES_SQL}) o USING (account_id)
"""

FIRST_HITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY account_id DESC) AS INTEGER) AS rank, account_id
FROM ({EARLIEST_PROBE_OUTCOMES_SQL})
WHERE hit AND account_id <= (SELECT max(account_id) FROM profile_probes)
ORDER BY account_id DESC
LIMIT 10
"""

SUCCESSFUL_PROBES_SQL = """
SELECT request_id, run_id, account_id, polled_at, body FROM profile_probes WHERE status = 200
"""

DISCOVERY_PAGES_SQL = f"""
WITH hits AS (
    SELECT account_id, row_number() OVER (ORDER BY account_id DESC) AS rank
    FROM ({EARLIEST_PROBE_OUTCOMES_SQL})
    WHERE hit
),
total AS (SELECT count(*) AS n FROM hits),
pages AS (
    SELECT t.r AS page FROM total, generate_series(0, total.n) AS t(r)
    WHERE (t.r = 0 AND total.n >= 1) OR 9 * t.r + 2 <= total.n
)
SELECT CAST(p.page AS BIGINT) AS page, CAST(h.rank AS BIGINT) AS rank, h.account_id
FROM pages p JOIN hits h ON h.rank BETWEEN 9 * p.page + 1 AND 9 * p.page + 10
"""

CRAWL_PAGES_SQL = f"""
SELECT page, count(*) AS hits, count(*) FILTER (WHERE page = 0 OR rank >= 9 * page + 2) AS new_hits,
       arg_max(account_id, rank) AS cursor
FROM ({DISCOVERY_PAGES_SQL})
GROUP BY page
"""

# One copy of each status-200 response, body kept only when it is valid JSON.
DISTINCT_OK_RESPONSES_SQL = """
SELECT request_id, account_id, polled_at, CASE WHEN json_valid(body) THEN body END AS doc
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY polled_at) AS copy
      FROM profile_probes WHERE status = 200)
WHERE copy = 1
"""

PLAYER_ELEMENTS_SQL = f"""
WITH arrays AS (
    SELECT request_id, json_extract(doc, '$.response.players[*]') AS players
    FROM ({DISTINCT_OK_RESPONSES_SQL})
    WHERE json_type(doc, '$.response.players') = 'ARRAY'
)
SELECT request_id, CAST(generate_subscripts(players, 1) - 1 AS INTEGER) AS pos, CAST(unnest(players) AS VARCHAR) AS player
FROM arrays
"""

PROFILE_TIMES_SQL = f"""
WITH firsts AS (
    SELECT request_id, json_extract(doc, '$.response.players[0]') AS p
    FROM ({DISTINCT_OK_RESPONSES_SQL})
    WHERE json_type(doc, '$.response.players') = 'ARRAY'
      AND json_array_length(CASE WHEN json_type(doc, '$.response.players') = 'ARRAY' THEN doc END, '$.response.players') > 0
)
SELECT request_id,
       CASE WHEN json_type(p, '$.timecreated') IN ('BIGINT', 'UBIGINT')
            THEN strftime(make_timestamp(CAST(p ->> '$.timecreated' AS BIGINT) * 1000000), '%Y/%m-%d %H:%M:%S') END AS created,
       CASE WHEN json_type(p, '$.lastlogoff') IN ('BIGINT', 'UBIGINT')
            THEN strftime(make_timestamp(CAST(p ->> '$.lastlogoff' AS BIGINT) * 1000000), '%Y/%m-%d %H:%M:%S') END AS lastlogoff
FROM firsts
"""

FIRST_PROFILES_SQL = """
SELECT account_id, request_id, polled_at, CAST(p AS VARCHAR) AS profile
FROM (
    SELECT account_id, request_id, polled_at, json_extract(doc, '$.response.players[0]') AS p,
           row_number() OVER (PARTITION BY account_id ORDER BY polled_at, request_id) AS rn
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM profile_probes)
    WHERE status = 200 AND json_type(doc, '$.response.players') = 'ARRAY'
      AND json_array_length(CASE WHEN json_type(doc, '$.response.players') = 'ARRAY' THEN doc END, '$.response.players') > 0
)
WHERE rn = 1
"""
