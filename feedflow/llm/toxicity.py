"""Toxicity scores from a small bidirectional gated recurrent network.

A word enters as its own embedding plus those of its character n-grams, so
inflected and unseen forms of a word are known by their characters. Two gated
recurrent layers read a window of words in either direction, attention pools
their states, and a logistic unit scores the window. Windows overlap and cover
the whole text; a text's score is that of its worst window. Everything is numpy.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.texts import gather, read_table, scan_texts

WINDOW, STRIDE = 24, 16
UNITS = 8
WORD_ROWS, CHAR_ROWS = 1 << 14, 1 << 15
CHAR_SIZES = (3, 5)
# Labelled texts of each class, the only ones that training sees.
SAMPLE_ROWS = 500
KEPT_WORDS = 300_000


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the input table for each word in lower case: itself, then its character n-grams.

    Returns the rows of all words in one array, and how many each word has.
    """
    marked = [b"^" + w.strip(b".,;:!?\"'()") + b"$" for w in words]
    sizes = np.array([len(m) for m in marked], np.int64)
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    own = np.fromiter((xxhash.xxh32_intdigest(m) % WORD_ROWS for m in marked), np.int64, len(marked))
    rows, owners, code = [own], [np.arange(len(words))], np.zeros(len(text), np.uint64)
    for n in range(1, max(CHAR_SIZES) + 1):
        code = (code << np.uint64(8))[:len(text) - n + 1] | text[n - 1:]
        if n in CHAR_SIZES:
            at = np.flatnonzero(np.arange(len(code)) + n <= ends[:len(code)])
            mixed = (code[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
            rows.append((mixed % np.uint64(CHAR_ROWS)).astype(np.int64) + WORD_ROWS)
            owners.append(owner[at])
    owners = np.concatenate(owners)
    return np.concatenate(rows)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Parameters: ``inputs`` (feature rows to both directions' gates), recurrent weights, pooling, output."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        self.p = {
            "inputs": r.normal(0, 0.1, (WORD_ROWS + CHAR_ROWS, 6 * UNITS)),
            "gates": r.normal(0, 0.2, (2, UNITS, 2 * UNITS)), "state": r.normal(0, 0.2, (2, UNITS, UNITS)),
            "bias": np.zeros(6 * UNITS), "focus": r.normal(0, 0.2, 2 * UNITS), "out": r.normal(0, 0.2, 2 * UNITS),
            "last": np.array([-1.0])}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def word_inputs(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Gate inputs of words: the sum of their features' rows, over the root of their number."""
        starts, out = np.cumsum(sizes) - sizes, np.empty((len(sizes), 6 * UNITS), np.float32)
        # Some words at a time: their features' rows take many times the room of the sums.
        for i in range(0, len(sizes), 4096):
            some = slice(i, i + 4096)
            taken = self.p["inputs"][rows[starts[i]:starts[i] + sizes[some].sum()]]
            out[some] = np.add.reduceat(taken, starts[some] - starts[i])
        return out / np.sqrt(sizes)[:, None].astype(np.float32)

    def run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple:
        """Window logits for gate inputs ``x`` (windows, steps, gates); padding is masked out."""
        n, steps, u = len(x), x.shape[1], UNITS
        states = np.zeros((n, steps, 2 * u), np.float32)
        tape = []
        for way in range(2):
            h, gates, inner = np.zeros((n, u), np.float32), self.p["gates"][way], self.p["state"][way]
            own, bias = slice(3 * u * way, 3 * u * way + 3 * u), self.p["bias"][3 * u * way:3 * u * way + 3 * u]
            for t in (range(steps) if way == 0 else range(steps - 1, -1, -1)):
                a = x[:, t, own] + bias
                g = sigmoid(a[:, :2 * u] + h @ gates)
                z, r = g[:, :u], g[:, u:]
                c = np.tanh(a[:, 2 * u:] + (r * h) @ inner)
                on = mask[:, t, None]
                new = h + on * z * (c - h)
                if keep:
                    tape.append((way, t, h, z, r, c, on))
                h = states[:, t, u * way:u * way + u] = new
        score = np.where(mask > 0, np.tanh(states) @ self.p["focus"] * 4, -1e9)
        weight = np.exp(score - score.max(1, keepdims=True))
        weight /= weight.sum(1, keepdims=True)
        pooled = (weight[:, :, None] * states).sum(1)
        return pooled @ self.p["out"] * 4 + self.p["last"][0], (states, weight, pooled, tape)

    def gradients(self, x: np.ndarray, kept: tuple, slope: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters and of ``x`` for the loss slope at each logit."""
        (states, weight, pooled, tape), u, p = kept, UNITS, self.p
        grad = {k: np.zeros_like(v) for k, v in p.items() if k != "inputs"}
        grad["last"][0], grad["out"] = slope.sum(), 4 * slope @ pooled
        d_pool = 4 * slope[:, None] * p["out"]
        d_states = weight[:, :, None] * d_pool[:, None]
        d_weight = (states * d_pool[:, None]).sum(2)
        d_score = weight * (d_weight - (weight * d_weight).sum(1, keepdims=True))
        squashed = np.tanh(states)
        grad["focus"] = 4 * np.einsum("nt,ntu->u", d_score, squashed)
        d_states = d_states + 4 * d_score[:, :, None] * p["focus"] * (1 - squashed ** 2)
        d_x = np.zeros_like(x)
        d_h = np.zeros((len(x), u), np.float32)
        for i in range(len(tape) - 1, -1, -1):
            way, t, h, z, r, c, on = tape[i]
            if i == len(tape) // 2 - 1:
                d_h = np.zeros_like(d_h)
            d = d_h + d_states[:, t, u * way:u * way + u]
            d_c = d * on * z * (1 - c ** 2)
            d_rh = d_c @ p["state"][way].T
            d_g = np.concatenate([d * on * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)], 1)
            grad["state"][way] += (r * h).T @ d_c
            grad["gates"][way] += h.T @ d_g
            d_x[:, t, 3 * u * way:3 * u * way + 3 * u] = np.concatenate([d_g, d_c], 1)
            d_h = d * (1 - on * z) + d_rh * r + d_g @ p["gates"][way].T
        grad["bias"] = d_x.sum((0, 1))
        return grad, d_x


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``counts`` words: text, first word, and words in it."""
    n = np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(counts)), n)
    first = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    return text, first, np.clip(counts[text] - first, 0, WINDOW)


class Scorer:
    """Scores texts with a trained network; the inputs of words already met are kept."""

    def __init__(self, network: Network):
        self.network, self.words = network, {}
        self.inputs = np.zeros((0, 6 * UNITS), np.float32)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self.words) > KEPT_WORDS:
            self.__init__(self.network)
        if fresh := list(dict.fromkeys(w for w in words if w not in self.words)):
            self.words |= {w: i for i, w in enumerate(fresh, len(self.words))}
            self.inputs = np.concatenate([self.inputs, self.network.word_inputs(*word_features(fresh))])
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    def window_logits(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        split = [(t or b"").lower().split() for t in texts]
        counts = np.array([len(w) for w in split], np.int64)
        numbers = np.append(self.numbers(list(chain.from_iterable(split))), np.zeros(WINDOW, np.int64))
        if not len(self.inputs):
            self.numbers([b""])
        text, first, size = windows(counts)
        begin = (np.cumsum(counts) - counts)[text] + first
        logits = np.empty(len(text), np.float32)
        for i in range(0, len(text), 4096):
            at = np.minimum(begin[i:i + 4096, None] + np.arange(WINDOW), len(numbers) - 1)
            mask = (np.arange(WINDOW) < size[i:i + 4096, None]).astype(np.float32)
            logits[i:i + 4096] = self.network.run(self.inputs[numbers[at]], mask)[0]
        return text, first, logits

    def scores(self, texts: list[bytes | None]) -> list[float]:
        if not texts:
            return []
        text, _, logits = self.window_logits(texts)
        return sigmoid(np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1)))).tolist()


def train(texts: list[bytes | None], labels: list[int], rounds: int = 5, batch: int = 64, seed: int = 0) -> Network:
    """Fits a network to labelled texts.

    Each round scores all windows and then learns from each text's worst one,
    plus a random other of clean texts, by Adam. Word features of both
    classes' texts start from how much oftener they occur in toxic ones.
    """
    r, network = np.random.default_rng(seed), Network(seed)
    texts = [(t or b"").lower().split() for t in texts]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(chain([b""], *texts)))}
    rows, sizes = word_features(list(vocabulary))
    starts = np.cumsum(sizes) - sizes
    numbers = [np.array([vocabulary[w] for w in t] or [0]) for t in texts]
    seen = np.ones((2, WORD_ROWS + CHAR_ROWS))
    for words, y in zip(numbers, labels, strict=True):
        words = np.unique(words)
        seen[int(y), np.unique(rows[gather(starts[words], sizes[words])])] += 1
    share = seen / (np.bincount(np.array(labels, int), minlength=2) + 2)[:, None]
    lean = np.clip(np.log(share[1] / share[0]), 0, 3) * (seen.sum(0) > 6)
    network.p["inputs"] += (lean[:, None] * r.choice([-0.5, 0.5], 6 * UNITS)).astype(np.float32)

    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    step, y = 0, np.array(labels, np.float32)
    for turn in range(rounds):
        text, first, logits = Scorer(network).window_logits([b" ".join(t) for t in texts])
        worst = np.lexsort((-logits, text))[np.searchsorted(text, np.arange(len(texts)))]
        others = r.choice(len(text), len(texts))
        chosen = np.concatenate([worst, others[y[text[others]] == 0]])
        r.shuffle(chosen)
        for i in range(0, len(chosen), batch):
            part = chosen[i:i + batch]
            words = [numbers[text[w]][first[w]:first[w] + WINDOW] for w in part]
            mask = np.arange(WINDOW) < np.array([len(w) for w in words])[:, None]
            words = np.concatenate(words)
            flat, wide = rows[gather(starts[words], sizes[words])], sizes[words]
            x = np.zeros((len(part), WINDOW, 6 * UNITS), np.float32)
            x[mask] = network.word_inputs(flat, wide)
            got, kept = network.run(x, mask.astype(np.float32), keep=True)
            grad, d_x = network.gradients(x, kept, (sigmoid(got) - y[text[part]]) / len(part))
            touched, inverse = np.unique(flat, return_inverse=True)
            each = np.repeat(d_x[mask] / np.sqrt(wide)[:, None], wide, axis=0)
            order = np.argsort(inverse, kind="stable")
            grad["inputs"] = np.add.reduceat(each[order], np.searchsorted(inverse[order], np.arange(len(touched))))
            step += 1
            rate = 0.01 * (1 - turn / rounds) + 0.001
            for k, g in grad.items():
                at = touched if k == "inputs" else slice(None)
                m, v = moments[k]
                m[at] = 0.9 * m[at] + 0.1 * g
                v[at] = 0.99 * v[at] + 0.01 * g * g
                network.p[k][at] -= (rate * (m[at] / (1 - 0.9 ** step)) / (np.sqrt(v[at] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return network


_scorers: dict[int, Scorer] = {}


def scorer(model: Broadcast) -> Scorer:
    """One scorer per model and worker."""
    if model.value.key not in _scorers:
        _scorers.clear()
        _scorers[model.value.key] = Scorer(model.value)
    return _scorers[model.value.key]


def score_toxicity(docs: DataFrame, network: Network, keep_text: bool = False) -> DataFrame:
    """Adds ``score``, from 0 to 1, to documents. A null or empty text is one window without words."""
    network.key = xxhash.xxh64_intdigest(b"".join(v.tobytes() for v in network.p.values()))
    model = docs.sparkSession.sparkContext.broadcast(network)
    return scan_texts(docs, lambda texts: [scorer(model).scores(texts)], "score double", keep_text=keep_text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Network:
    """Trains on at most ``rows`` labelled documents of each class, chosen by a hash of their id.

    One row in five, by the checksum of its id, is held out and never seen.
    """
    usable = labels.where("toxic is not null and doc_id is not null").where(~held_out("doc_id"))
    order = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    chosen = [usable.where(F.col("toxic") == y).dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(rows)
              for y in (0, 1)]
    ids = chosen[0].union(chosen[1]).select("doc_id", F.col("toxic").alias("label"))
    sample = sorted((r[0], int(r[1]), r[2] or "") for r in
                    docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "label", "text").collect())
    return train([t.encode() for _, _, t in sample], [y for _, y, _ in sample])


def held_out(doc_id: str):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and whether its label was kept from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
