"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint keeps, per bit, the majority over the hashes of its word
shingles. Fingerprints are cut into six blocks; two that differ in at most three
bits agree on at least three blocks, so a join on every choice of three blocks
misses no pair. Candidates are verified by Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.components import connected_components
from feedflow.llm.hashing import xxh64_spans
from feedflow.llm.texts import read_table, scan_texts

BLOCKS = 6
SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints of one block key that are compared in one task.
CHUNK = 1024
HASHES_AT_ONCE = 1 << 18


def fingerprints(texts: list[bytes | None], shingle: int = SHINGLE_WORDS) -> list[int]:
    """The 64-bit SimHash, signed, of each text's word shingles, repeats included.

    A text of fewer words is one shingle; without words the fingerprint is zero.
    """
    joined = [b" ".join((t or b"").lower().split()) for t in texts]
    buffer = b" ".join(joined)
    spaces = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(buffer))
    words = np.array([j.count(b" ") + 1 for j in joined], np.int64)
    counts = np.maximum(1, words - shingle + 1)
    after = np.cumsum(counts)
    first = np.arange(after[-1] if len(after) else 0) + np.repeat(np.cumsum(words) - words - after + counts, counts)
    last = first + np.repeat(np.minimum(words, shingle), counts) - 1
    hashes = np.concatenate([np.zeros(0, np.uint64)] + [
        xxh64_spans(buffer, starts[first[i:i + HASHES_AT_ONCE]], ends[last[i:i + HASHES_AT_ONCE]])
        for i in range(0, len(first), HASHES_AT_ONCE)]).astype(">u8").view(np.uint8).reshape(-1, 8)
    prints = []
    for text, n, end in zip(joined, counts.tolist(), after.tolist(), strict=True):
        ones = sum(np.unpackbits(hashes[i:min(i + HASHES_AT_ONCE, end)], axis=1).sum(0, dtype=np.int64)
                   for i in range(end - n, end, HASHES_AT_ONCE))
        prints.append(int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True) if text else 0)
    return prints


def block_masks(max_bits: int, blocks: int = BLOCKS) -> list[int]:
    """Masks of every choice of ``blocks - max_bits`` blocks of a fingerprint, as signed longs."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Fewest links that join all fingerprints connected within a list: a forest, not all pairs."""
    rest, links, reached = np.unique(np.array(prints, np.int64)), [], []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        # Counted unsigned: of a signed number, NumPy counts the bits of the absolute value.
        near = np.bitwise_count((rest ^ (x := reached.pop())).view(np.uint64)) <= max_bits
        found, rest = rest[near], rest[~near]
        links += [(int(x), int(y)) for y in found]
        reached += list(found)
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    A block key shared by very many fingerprints is cut into chunks, and every
    two chunks meet in a task of their own, so no pair is lost and no task or
    row grows with the key.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits, blocks)])
    keyed = (prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
             .select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key")))
    shared = keyed.groupBy("mask", "key").count().where("count > 1")
    chunks = F.ceil(F.col("count") / CHUNK)
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    met = (keyed.join(shared, ["mask", "key"]).withColumn("chunks", chunks).withColumn("mine", mine)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
           .groupBy("mask", "key", F.least("mine", "other"), F.greatest("mine", "other"))
           .agg(F.collect_list("fingerprint").alias("prints")).select("prints"))

    def link(batches):
        for frame in batches:
            links = [x for p in frame["prints"] for x in spanning_links(p, max_bits)]
            yield frame.iloc[:0].assign(a=None, b=None)[["a", "b"]] if not links else type(frame)(links, columns=["a", "b"])

    return met.mapInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          blocks: int = BLOCKS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (long), ``component`` and ``component_id`` of every document.

    ``component`` is the smallest fingerprint reachable over fingerprints at most
    ``max_bits`` apart and tells components apart. ``component_id`` is the smallest
    ``doc_id`` in it, which components may share where ids repeat or are null; a
    null ``doc_id`` never names a component unless no member has an id. Texts
    without words, null ones included, have fingerprint zero and are linked like
    any other. ``text_hash`` tells apart rows that repeat an id. More ``blocks``
    make rarer keys, for corpora of billions of documents.
    """
    def scan(texts: list[bytes | None]) -> list:
        return [fingerprints(texts, shingle)]

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = scan_texts(docs, scan, "fingerprint long").checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(link_fingerprints(prints, max_bits, blocks))
    joined = (prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    ids = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(ids, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")
