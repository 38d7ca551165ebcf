"""Quality verdicts by weak supervision.

Rules look at a few counts of each text and vote good, bad, or abstain. No rule
is trusted by itself: expectation-maximisation over the votes of the whole
corpus estimates how often each rule votes either way on good and on bad texts,
and the posterior probability of "good" decides.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table, scan_texts

SYMBOLS = b"#*$%&|<>"
SYMBOL_RUN = re.compile(rb"[#*$%&|<>]+")
NOT_LETTERS = bytes(c for c in range(0x80) if not chr(c).isalpha())
SPACES = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNT_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, n_lines long, n_letters long, n_symbol_runs long")


def repeated_window_words(words: list[list[bytes]]) -> np.ndarray:
    """Per text, the words inside three-word windows that the text has twice or more."""
    sizes = np.array([len(w) for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    h = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, int(sizes.sum())).view(np.uint64)
    if len(h) < 3:
        return np.zeros(len(words), np.int64)
    key = (h[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    key = (key + h[2:]) * np.uint64(0xD6E8FEB86659FD93) + owner[2:].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    inside = np.flatnonzero(owner[:-2] == owner[2:])
    order = inside[np.argsort(key[inside])]
    same = key[order][1:] == key[order][:-1]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    hit = np.zeros(len(h), bool)
    for step in range(3):
        hit[repeated + step] = True
    return np.bincount(owner[hit], minlength=len(words))


def text_counts(texts: list[bytes | None]) -> list:
    """The columns of ``COUNT_FIELDS`` for each text; a null text counts as empty."""
    texts = [t or b"" for t in texts]
    words = [t.split() for t in texts]
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    return [
        [len(w) for w in words],
        [len(t.translate(None, SPACES + CONTINUATION_BYTES)) for t in texts],
        [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        [len(x) - len(set(x)) for x in lines],
        repeated_window_words(words),
        [len(x) for x in lines],
        [len(t.translate(None, NOT_LETTERS + CONTINUATION_BYTES)) for t in texts],
        [len(SYMBOL_RUN.findall(t)) for t in texts],
    ]


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains.

    Repetition and length only speak against a text: junk, too, may be long and varied.
    """
    def vote(bad: Column, good: Column | None = None) -> Column:
        opinion = F.when(bad, -1)
        return (opinion if good is None else opinion.when(good, 1)).otherwise(0)

    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    length, letters = F.col("word_chars") / words, F.col("n_letters") / chars
    symbols, runs = F.col("n_symbols") / chars, F.col("n_symbol_runs") / words
    return {
        "length_vote": vote(F.col("n_words") < 50),
        "word_vote": vote((length < 2.5) | (length > 12), length.between(3.5, 7)),
        "letter_vote": vote(letters < 0.8, letters > 0.93),
        "symbol_vote": vote(symbols > 0.05, symbols < 0.01),
        "symbol_run_vote": vote(runs > 0.2, runs < 0.02),
        "repeat_vote": vote(F.col("n_repeat_words") / words > 0.3),
        "line_vote": vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) > 0.3),
    }


def fit_vote_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Log-odds of "good": of the prior, and of each (rule, vote + 1).

    ``patterns`` holds distinct vote rows and ``counts`` how often each occurs.
    Starts from the majority of votes; each round re-estimates the vote
    frequencies of both classes, smoothed by one vote.
    """
    if not len(patterns):
        return 0.0, np.zeros((patterns.shape[1], 3))
    onehot = patterns[:, :, None] == np.array([-1, 0, 1])
    good = 1 / (1 + np.exp(-2.0 * patterns.sum(1)))
    for _ in range(rounds):
        tables = []
        for share in (good, 1 - good):
            seen = np.einsum("p,prv->rv", counts * share, onehot) + 1
            tables.append(seen / seen.sum(1, keepdims=True))
        prior = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        weights = np.log(tables[0] / tables[1])
        new = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", onehot, weights), -50, 50)))
        done, good = np.abs(new - good).max() < 1e-6, new
        if done:
            break
    return float(prior), weights


def judge_quality(docs: DataFrame) -> DataFrame:
    """Adds counts, votes, ``quality`` (posterior probability) and ``kept`` to documents.

    ``base_failed`` marks texts of under 50 words or with over half their words
    in repeated three-word windows; these are never kept. A null or empty text
    has no words and so fails. Repeated rows are judged alike. Vote patterns,
    at most three to the power of the number of rules, are all that the driver sees.
    """
    rules = votes()
    counted = scan_texts(docs, text_counts, COUNT_FIELDS).withColumns(rules).checkpoint()
    seen = counted.groupBy(*rules).count().collect()
    prior, weights = fit_vote_model(
        np.array([[r[v] for v in rules] for r in seen], int).reshape(-1, len(rules)),
        np.array([r["count"] for r in seen], float))
    odds = F.lit(prior)
    for name, (bad, none, good) in zip(rules, weights.tolist(), strict=True):
        odds += F.when(F.col(name) < 0, bad).when(F.col(name) > 0, good).otherwise(none)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= 0.5)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, votes and the quality verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_quality(docs).select(*first, "quality", *votes())
