"""Exact removal of repeated passages by prefix-free parsing.

A rolling hash picks a trigger in every stretch of ``LENGTH`` bytes: its least
hashed gram. Starts of stretches with the same trigger form a phrase, which
overlaps the next so that every stretch lies in one phrase. Repetitive text has
few distinct phrases. These form the dictionary, where all but the first occurrence
of a phrase are repeats at once. Only phrases that share a trigger and differ can
still share stretches; the suffixes of these alone are put in corpus order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedflow.llm.texts import gather, read_table, scan_texts

LENGTH = 100
GRAM = 24
# Bits that hold a place while the least gram of a window is sought; longer texts are searched part by part.
PLACE_BITS = 27
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


class RollingHash:
    """Hashes of any stretches of some bytes, from running sums modulo 2 ** 64."""

    def __init__(self, text: bytes):
        n = len(text)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        back = np.full(n + 1, INVERSE, np.uint64)
        back[0] = 1
        self.back = np.multiply.accumulate(back)
        terms = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(powers)[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(29)


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the least hash in every window of ``width`` hashes, the first of several."""
    step, bits = (1 << PLACE_BITS) - width, np.uint64(PLACE_BITS)
    found = []
    for at in range(0, len(hashes) - width + 1, step):
        part = hashes[at:at + step + width - 1]
        least = part >> bits << bits | np.arange(len(part), dtype=np.uint64)
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        windows, rest = len(part) - width + 1, width - reach
        least = np.minimum(least[:windows], least[rest:rest + windows])
        found.append((least & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64) + at)
    return np.concatenate(found)


def phrases(text: bytes, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, trigger and hash of every phrase of joined texts that end at ``ends``."""
    n = len(text) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    rolling = RollingHash(text)
    grams = rolling(slice(0, len(text) - gram + 1), slice(gram, len(text) + 1))
    trigger = least_places(grams, length - gram + 1)
    begins = np.concatenate([[0], ends[:-1]])
    usable = np.maximum(0, ends - begins - length + 1)
    starts = gather(begins, usable)
    if not len(starts):
        return phrases(b"", ends, length, gram)
    trigger = trigger[starts]
    first = np.flatnonzero((np.diff(trigger, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    sizes = np.diff(first, append=len(starts))
    start = starts[first]
    return start, sizes, grams[trigger[first]], rolling(start, start + sizes + length - 1)


def first_of_each(doc: np.ndarray, at: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Marks the rows that come first by document and place among those with equal keys."""
    order = np.lexsort((at, doc, *keys))
    new = np.zeros(len(order), bool)
    for k in keys:
        new |= np.diff(k[order], prepend=k[order][:1] + k.dtype.type(1)) != 0
    # Rows that repeat a document's id and place are no earlier than each other.
    lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    same = (doc[order] == doc[order][lead]) & (at[order] == at[order][lead])
    first = np.zeros(len(order), bool)
    first[order] = new | same
    return first


def per_text(counts: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``removed`` spans of each row.

    Removes every byte covered by a ``length``-byte stretch that also starts
    earlier: in a document with a smaller ``doc_id``, or before in the same one.
    Texts count as UTF-8 bytes, null as none; stretches never cross documents.
    Rows that repeat an id count as one document, so identical rows do not
    remove each other. A null id comes before all others.
    """
    no_id = -(1 << 63)
    # Both joins below read the same columns, so the texts are shuffled once.
    texts = docs.select("text", F.coalesce("doc_id", F.lit(no_id)).alias("doc"), F.xxhash64("text").alias("text_hash"))

    def parse(texts: list[bytes | None], ids: list[int]) -> list:
        """Phrases new to this slice, and as trigger-less rows the stretches already known to repeat."""
        ends = np.cumsum([len(t or b"") for t in texts])
        start, sizes, trigger, phrase = phrases(b"".join(t or b"" for t in texts), ends, length, gram)
        owner = np.searchsorted(ends, start, side="right")
        at = start - np.concatenate([[0], ends])[owner]
        first = first_of_each(np.array(ids, np.int64)[owner], at, trigger, phrase)
        # Neighbouring repeats join into one row.
        joined = ~first & np.concatenate([[False], ~first[:-1] & (start[:-1] + sizes[:-1] == start[1:])])
        group = np.cumsum(~joined) - 1
        sizes = np.bincount(group, sizes, group[-1] + 1).astype(np.int64) if len(group) else sizes
        owner, at, trigger, phrase, first = (x[~joined] for x in (owner, at, trigger, phrase, first))
        trigger = np.where(first, trigger, phrase + np.arange(len(first), dtype=np.uint64))
        return per_text(np.bincount(owner, minlength=len(texts)), at.astype(np.int32), sizes.astype(np.int32),
                        trigger.view(np.int64), phrase.view(np.int64), ~first)

    def spell(texts: list[bytes], ranges: list[list[dict]]) -> list:
        """The bytes of phrases whose stretches are to be compared."""
        return [[[{"at": r["at"], "trigger": r["trigger"], "bytes": text[r["at"]:r["at"] + r["size"] + length - 1]}
                  for r in found] for text, found in zip(texts, ranges, strict=True)]]

    def cut(texts: list[bytes | None], spans: list[list[dict] | None]) -> list:
        out = [[], [], [], [], []]
        for text, found in zip(texts, spans, strict=True):
            text = text or b""
            edge = np.zeros(len(text) + 1, np.int64)
            for s in found or []:
                edge[s["at"]] += 1
                edge[s["at"] + s["size"] + length - 1] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            runs = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
            kept, last = hashlib.sha256(), 0
            for a, b in [*runs, [len(text), 0]]:
                kept.update(text[last:a])
                last = b
            for column, value in zip(out, (len(text), int(gone.sum()), len(runs), kept.hexdigest(),
                                           [{"start": a, "end": b} for a, b in runs]), strict=True):
                column.append(value)
        return out

    key = ["doc", "text_hash"]
    parsed = scan_texts(texts.withColumn("ids", F.col("doc")), parse,
                        "at array<int>, size array<int>, trigger array<long>, phrase array<long>, known array<boolean>",
                        beside=("ids",))
    parts = parsed.select(*key, F.inline(F.arrays_zip("at", "size", "trigger", "phrase", "known")))
    place = F.struct("doc", "at")
    marks = (parts.withColumn("first", F.min(place).over(W.partitionBy("trigger", "phrase")))
             .withColumn("shared", F.min("phrase").over(W.partitionBy("trigger"))
                         != F.max("phrase").over(W.partitionBy("trigger")))
             .withColumn("repeats", F.col("known") | (F.col("first") < place))
             .where("repeats or shared").select(*key, "at", "size", "trigger", "repeats").checkpoint())

    unsure = marks.where("not repeats").groupBy(*key).agg(
        F.collect_list(F.struct("at", "size", "trigger")).alias("ranges"))
    # Phrases travel as bytes, and their suffixes are spelled out where all of a trigger's phrases meet.
    spelled = scan_texts(texts.join(unsure, key), spell, "phrases array<struct<at:int,trigger:long,bytes:binary>>",
                         beside=("ranges",))
    suffixes = spelled.select(*key, F.inline("phrases")).repartition("trigger").withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)))
    starts = suffixes.select(*key, (F.col("at") + F.col("step")).alias("at"), "trigger",
                             F.xxhash64(F.substr("bytes", F.col("step") + 1, F.lit(length))).alias("stretch"))
    again = (starts.withColumn("first", F.min(place).over(W.partitionBy("trigger", "stretch")))
             .where(F.col("first") < place).select(*key, "at", F.lit(1).alias("size")))

    spans = marks.where("repeats").select(*key, "at", "size").union(again).groupBy(*key).agg(
        F.collect_list(F.struct("at", "size")).alias("spans"))
    done = scan_texts(texts.join(spans, key, "left"), cut,
                      "n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                      "removed array<struct<start:long,end:long>>", beside=("spans",))
    return done.select(F.nullif("doc", F.lit(no_id)).alias("doc_id"), *done.columns[2:])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's repeated bytes and the digest of what is left."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
