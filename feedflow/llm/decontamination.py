"""Benchmark decontamination: finds passages of test questions and answers in documents.

An Aho-Corasick automaton over the words of every ten-word window of the
benchmark reads each document once. Matches are word positions, which map back
to character offsets of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table, scan_texts

WINDOW_WORDS = 10
# Benchmark text per automaton. A worker holds one automaton at a time (some
# seventy times its text); a larger benchmark is matched part after part.
AUTOMATON_BYTES = 2 << 20
# Letters in lower case, digits and non-ASCII bytes stay; all else separates words.
NORMAL = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256)).lower()
HIT_FIELDS = ("n_words long, n_hit long, item_ids array<string>, "
              "spans array<struct<start:long,end:long>>")


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class Matcher:
    """The windows of some benchmark items, as one automaton over word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        owners = defaultdict(set)
        for item, text in items:
            words = normal_words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[i:i + window])].add(item)
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, ids in owners.items():
            key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            self.automaton.add_word(key, (len(key), ids))
        if owners:
            self.automaton.make_automaton()

    def matches(self, words: list[bytes]) -> list[tuple[int, tuple[int, set]]]:
        """The last word's position, length and items of every occurring window."""
        if not self.numbers or not words:
            return []
        return list(self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))))


@lru_cache(maxsize=1)
def matcher(part, window: int) -> Matcher:
    return Matcher(part.value, window)


def hit_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets in the original text of each run of hit words."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
    return [(int(chars[edges[a, 0]]), int(chars[edges[b - 1, 1]])) for a, b in runs]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       keep_text: bool = False) -> DataFrame:
    """Adds to each document the benchmark windows found in it.

    ``n_hit`` counts the document's words inside any occurrence of a window,
    ``item_ids`` lists the items whose windows occur (as text, sorted), ``spans``
    gives the hit passages as character offsets. An item shorter than a window
    is one window by itself; an item without words, or null, is none. Null
    documents have no words. Repeated items count once; an item with a null id
    marks words but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // AUTOMATON_BYTES) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(n))
    parts = [docs.sparkSession.sparkContext.broadcast(
        [(r[0], bytes(r[1]) if r[1] is not None else None) for r in items.where(part == i).collect()])
        for i in range(n)]

    def scan(texts: list[bytes | None]) -> list:
        words = [normal_words(t) for t in texts]
        hits = [None] * len(texts)
        found = [set() for _ in texts]
        for part in parts:
            finder = matcher(part, window)
            for i, w in enumerate(words):
                for last, (length, ids) in finder.matches(w):
                    if hits[i] is None:
                        hits[i] = np.zeros(len(w), bool)
                    hits[i][last - length + 1:last + 1] = True
                    found[i] |= ids
        return [
            [len(w) for w in words],
            [0 if h is None else int(h.sum()) for h in hits],
            [sorted(f - {None}) for f in found],
            [[] if h is None else [{"start": a, "end": b} for a, b in hit_spans(t, h)]
             for t, h in zip(texts, hits, strict=True)],
        ]

    return scan_texts(docs, scan, HIT_FIELDS, keep_text=keep_text)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words and benchmark hits."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, root, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "item_ids", "spans")
