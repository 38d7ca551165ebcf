"""Removal of lines that many documents share, with built-in functions only.

Every long enough line becomes a hash with its document and place. The hashes are
cut into ranges, and each range is read in order of hash, document (the largest
first) and place, so that the occurrences to keep come first and the others follow. What each document
keeps is returned as a bitmap compressed into its runs of kept lines; no text moves
until a caller applies it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table
from feedflow.session import run_dir

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
# Lines that hold more than about 1 / 16,000 of all occurrences are settled apart; there can't be more of them than this.
COMMON_LINES = 16_384
COUNTERS = 65_536
# Occurrences in one range of hashes.
RANGE_ROWS = 1 << 21


def line_key(line: Column) -> Column:
    """A line without white space at its ends, its letters A to Z in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_occurrences(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``place`` and two hashes of the key of every line with ``least_chars`` or more."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))).alias("place", "line"))
    keys = lines.select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= least_chars).select(
        "doc_id", "text_hash", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))


def _settle_common(lines: DataFrame, least_documents: int) -> DataFrame:
    """The documents and the largest id of each very common line, counted with partial sums."""
    common = lines.agg(F.expr(f"approx_top_k(hash, {COMMON_LINES}, {COUNTERS})").alias("top")).select(
        F.explode("top.item").alias("hash"))
    holders = lines.join(F.broadcast(common), "hash", "left_semi").select("hash", "hash2", "doc_id").distinct()
    # A null id is a document too, the smallest one.
    return holders.groupBy("hash", "hash2").agg(
        (F.count(F.lit(1)) >= least_documents).alias("shared"), F.max("doc_id").alias("keeper"))


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The lines that each document keeps when shared lines stay in one document only.

    A line of ``least_chars`` or more characters that ``least_documents`` or more
    documents hold stays in the one with the largest ``doc_id``, at all its places.
    Returns ``doc_id``, ``text_hash``, ``n_dropped`` and ``kept``, the runs
    ``(start, length)`` of kept lines before the last dropped one, for documents
    that lose a line; all others keep everything. Rows with one id are one document;
    a null id is the smallest. Null and empty texts, and empty tables, lose nothing.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "lines")
    line_occurrences(docs, least_chars).write.parquet(f"{path}/occurrences")
    lines = spark.read.parquet(f"{path}/occurrences")
    ranges = lines.count() // RANGE_ROWS + int(spark.conf.get("spark.sql.shuffle.partitions"))

    # A line in a third of all documents would fill one range; it meets its few counts where it lies.
    _settle_common(lines, least_documents).write.parquet(f"{path}/common")
    common = spark.read.parquet(f"{path}/common")
    told = lines.join(F.broadcast(common), ["hash", "hash2"], "left")
    smaller = F.coalesce(F.col("doc_id") < F.col("keeper"), F.col("doc_id").isNull() & F.col("keeper").isNotNull())
    place = ["doc_id", "text_hash", "place"]
    dropped = told.where(F.col("shared") & smaller).select(place)

    # Hashes are spread evenly, so equal parts of their span are ranges of equal size.
    part = F.shiftright(F.shiftrightunsigned("hash", 32) * ranges, 32).cast("int")
    ranged = told.where("shared is null").select(*place, "hash", "hash2", part.alias("part")).repartitionById(ranges, "part")
    latest = F.col("doc_id").desc_nulls_last()
    ranged = ranged.sortWithinPartitions("part", "hash", "hash2", latest, "place")
    line = W.partitionBy("part", "hash", "hash2")
    number = F.dense_rank().over(line.orderBy(latest))
    later = ranged.withColumn("document", number).withColumn("documents", F.max("document").over(line)).where(
        (F.col("document") > 1) & (F.col("documents") >= least_documents)).select(place)

    places = F.array_sort(F.collect_set("place"))
    runs = F.transform("places", lambda p, i: F.struct(
        (F.coalesce(F.get("places", i - 1), F.lit(-1)) + 1).alias("start"),
        (p - F.coalesce(F.get("places", i - 1), F.lit(-1)) - 1).alias("length")))
    return dropped.union(later).groupBy("doc_id", "text_hash").agg(places.alias("places")).select(
        "doc_id", "text_hash", F.size("places").cast("long").alias("n_dropped"),
        F.filter(runs, lambda r: r["length"] > 0).alias("kept"), (F.element_at("places", -1) + 1).alias("rest"))


def drop_shared_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Applies ``keep_bitmaps`` to the texts it was made from; adds ``n_lines``, as they were, and ``n_dropped``.

    Columns of these names are replaced. The documents move once, to meet their
    bitmaps; they are not sorted.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marks = bitmaps.select(*[F.col(c).alias(f"{c}_") for c in bitmaps.columns]).hint("shuffle_hash")
    same = F.col("doc_id").eqNullSafe(F.col("doc_id_")) & (F.xxhash64("text") == F.col("text_hash_"))
    cut = docs.select(columns).join(marks, same, "left").withColumn("lines_", text_lines(F.col("text")))
    runs = F.concat(F.transform("kept_", lambda r: F.slice("lines_", r["start"] + 1, r["length"])),
                    F.array(F.slice("lines_", F.col("rest_") + 1, F.size("lines_"))))
    text = F.when(F.col("rest_").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    return cut.select(*[text.alias(c) if c == "text" else c for c in columns], F.size("lines_").cast("long").alias("n_lines"),
                      F.coalesce("n_dropped_", F.lit(0)).alias("n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines, how many of them are shared and dropped, and a digest of the text that is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
