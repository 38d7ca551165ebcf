"""Shared lines, whitening and hard negatives against plain versions over rows built here."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from feedflow.llm import lines, negatives, whitening

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few different lines, some of them common, with odd rows."""
    r = random.Random(3)
    known = ["short", "  A LINE that many documents hold\t", "a line that MANY documents hold", "Ünique LÄNGE of a line, Ü",
             "ünique länge of a line, ü", "x" * 19, "y" * 20, "", " " * 40, "one more line that some documents share"]
    rows = [(i, "\n".join(r.choice(known) if r.random() < 0.5 else f"line number {r.randrange(90)} of the text" for _ in range(r.randrange(9))))
            for i in range(150)]
    return rows + [(200, None), (201, ""), (202, "\n" * 3000), (203, "\n".join(known * 200)), rows[5], (None, "\n".join(known))]


def test_shared_lines_stay_in_the_last_document(spark, texts):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(small)

    def number(doc_id):
        return -1 if doc_id is None else doc_id

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(number(i))
    expected = []
    for i, text in texts:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == number(i)]
        expected.append((number(i), len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    docs = spark.createDataFrame([(*t, 0.5) for t in texts], "doc_id long, text string, n_dropped double")
    done = lines.drop_shared_lines(docs, lines.keep_bitmaps(docs))
    assert done.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((number(r.doc_id), r.n_lines, r.n_dropped, r.text or "") for r in done.collect()) == sorted(expected)
    assert sum(e[2] for e in expected) > 100


def test_no_documents_lose_no_lines(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_shared_lines(docs, lines.keep_bitmaps(docs)).count() == 0


@pytest.mark.parametrize("values", [
    [5.0, 3, 2, 1, 0.1], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 0.5 + 1e-7], [2.0, 2, 2, 1, 0, 0], [7.0], [1e-3 ** i for i in range(5)],
])
def test_refinement_reaches_extended_precision(values):
    r = np.random.default_rng(1)
    q = np.linalg.qr(r.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(4):  # the test's own vectors must be orthogonal beyond double precision
        q = q + q @ (np.eye(len(values)) - q.T @ q) / 2
    known = np.sort(np.array(values, np.longdouble))[::-1]
    a = (q * known) @ q.T
    found, vectors = whitening.refined_eigenvectors((a + a.T) / 2)
    assert np.abs(found - known).max() < 1e-17 * known[0]
    assert np.abs(a @ vectors - vectors * found).max() < 1e-17 * known[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17


def vector_rows(n: int, width: int, seed: int = 2) -> list[tuple]:
    """Made-up vectors of three clusters, with ties, repeats and unusable ones."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(3, width)) / 4
    rows = [(i, (centres[i % 3] + r.normal(size=width) / 6).astype(np.float32).tolist(), int(r.integers(4))) for i in range(n)]
    rows += [(n + i, rows[7][1], i % 3) for i in range(30)]
    bad = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [1.0] * (width + 1)]
    return rows + [(n + 100 + i, v, 1) for i, v in enumerate(bad)] + [(n + 200, rows[0][1], None)]


def usable(rows: list[tuple], width: int) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == width and None not in r[1] and np.isfinite(r[1]).all()]


def test_whitening_equals_a_plain_one(spark):
    rows = [(i, [x + 3000 for x in v] if v and None not in v else v, label) for i, v, label in vector_rows(300, 6)]
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    fit = whitening.fit_whitening(table, components=4)
    done = {r.vec_id: r for r in whitening.whiten(table, fit).collect()}
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    good = usable(rows, 6)
    assert sorted(done) == sorted(r[0] for r in good)
    points = np.floor(64 * np.array([r[1] for r in good])).astype(np.int64)
    distinct = np.unique(points, axis=0)
    assert fit.rows == len(distinct) < len(good)
    whole = len(distinct) * points - distinct.sum(0)
    assert [int(done[r[0]].deviation) for r in good] == (whole * whole).sum(1).tolist()
    white = {tuple(p): done[r[0]].whitened for p, r in zip(points.tolist(), good, strict=True)}
    spread = np.array(list(white.values()))
    assert np.abs(spread.mean(0)).max() < 1e-9 and np.abs(np.cov(spread.T, bias=True) - np.eye(4)).max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert np.allclose(fit.explained, values[:4] / values.sum(), rtol=1e-9) and fit.identity_error < 1e-12


def test_whitening_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], VECTORS)
    fit = whitening.fit_whitening(same)
    assert fit.rows == 1 and [r.whitened for r in whitening.whiten(same, fit).collect()] == [[], []]
    assert whitening.fit_whitening(same.where("vec_id > 5")) is None


def test_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(product(range(8), repeat=3)))
    places = negatives.hilbert_places(cells, 3)
    path = cells[np.argsort(places)]
    assert sorted(places) == list(range(512)) and np.abs(np.diff(path, axis=0)).sum(1).max() == 1


def plain_negatives(rows: list[tuple], width: int, step: int) -> list[tuple]:
    good = [r for r in usable(rows, width) if r[2] is not None]
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    points = np.floor(256 * np.array([r[1] for r in good])).astype(np.int64)
    found = []
    for a in np.flatnonzero(ids % step == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in others if 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:10])]
    return sorted(tuple(map(int, f)) for f in found)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "SLAB_ANCHORS", 40)
    table = spark.createDataFrame(vector_rows(600, 10), VECTORS).repartition(3)
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = sorted(tuple(r) for r in negatives.hard_negatives(table, "vec_id % 5 = 0").collect())
    assert found == plain_negatives(rows, 10, 5) and len(found) > 1000


def test_no_anchor_has_no_negatives(spark):
    table = spark.createDataFrame(vector_rows(20, 4), VECTORS)
    assert negatives.hard_negatives(table, "vec_id < 0").count() == 0
    assert negatives.hard_negatives(table.where("vec_id < 0"), "true").count() == 0
