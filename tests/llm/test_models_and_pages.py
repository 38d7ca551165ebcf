"""Piece encoding against its library, toxicity on held-out rows, page texts, and the pipeline."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import random

import numpy as np
import pytest
import sentencepiece

from feedflow.llm import html_text, pieces, toxicity


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return pieces.default_model()


def test_pieces_equal_the_library(spark, model):
    r = random.Random(7)
    texts = ["", None, " ", "  a  b\n\nc\t", "▁x", "<s>hi</s><0x0A>", "\r\n a", "a \n b", "ab" * 600, "執梦က" * 99, "😀\x00z", "no\n", "\n"]
    texts += ["".join(r.choices("ab  \n\teitnhé▁=-_.,01日\r<>", k=r.randrange(80))) for _ in range(400)]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "row")
    for row in pieces.encode_pieces(docs, model, decode=True).collect():
        ids = library.encode(texts[row.row] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_gradients_match_small_steps():
    network, r = toxicity.Network(1), np.random.default_rng(0)
    x, mask = r.normal(size=(3, 5, 6 * toxicity.UNITS)), np.ones((3, 5), np.float32)
    mask[1, 3:] = 0
    y = np.array([1, 0, 1])
    network.p = {k: v.astype(float) for k, v in network.p.items()}

    def loss() -> float:
        return np.log1p(np.exp(-(2 * y - 1) * network.run(x, mask)[0])).sum()

    got, kept = network.run(x, mask, keep=True)
    grad, _ = network.gradients(x, kept, toxicity.sigmoid(got) - y)
    for name in ("gates", "state", "bias", "focus", "out"):
        p, at = network.p[name], tuple(s // 2 for s in network.p[name].shape)
        p[at] += 1e-3
        high = loss()
        p[at] -= 2e-3
        low = loss()
        p[at] += 1e-3
        assert (high - low) / 2e-3 == pytest.approx(grad[name][at], abs=2e-3)


def test_toxic_words_are_found_in_unseen_forms_and_long_texts(spark):
    # Invented words; "grubnak" with any ending stands for an insult.
    r = random.Random(3)
    words = ["".join(r.choices("aeioulmnrst", k=r.randrange(2, 9))) for _ in range(300)]

    def text(toxic: bool, n: int) -> str:
        out = r.choices(words, k=n)
        for _ in range(toxic and 2):
            out[r.randrange(n)] = "grubnak" + "".join(r.choices("aeioulm", k=3))
        return " ".join(out)

    train = [(i, text(i % 2 == 1, r.randrange(5, 90)), i % 2) for i in range(500)]
    tests = [(1000 + i, text(i % 2 == 1, 900 if i < 20 else 40), i % 2) for i in range(120)]
    odd = [(2000, None, None), (2001, "", None), (None, "ok", None), train[0]]
    docs = spark.createDataFrame(train + tests + odd, "doc_id long, text string, toxic int")
    network = toxicity.fit_toxicity(docs, docs.where("doc_id < 1000").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(docs, network).collect()
    assert len(got) == docs.count() and all(0 <= x.score <= 1 for x in got)
    held = [x for x in got if x.doc_id is not None and 1000 <= x.doc_id < 2000]
    assert sum((x.score >= 0.5) == bool(x.toxic) for x in held) >= 0.95 * len(held)


PAGE = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>menu</a></ul></nav>"
        "<div class=\"ad\">buy</div>{}<div class='comments'><p>first!</p></div><footer>&copy; us</footer></body></html>")


def test_page_texts(spark):
    article = "<article><h1>Head &amp; tail</h1><p>One  <b>bold</b>\nword<p>Two<br>lines</p><aside>no</aside></article>"
    rows = [(1, "http://a.example/1", PAGE.format(article)), (2, "http://a.example/2", PAGE.format("<article><h1>Only</h1></article>")),
            (3, "http://b.example/", PAGE.format("<div><p>Plain<p>page</div>")), (4, None, None), (5, "x", ""), (5, "x", ""),
            (6, "http://A.example:80/", "<p>broken <"), (7, "http://b.example/7", PAGE.format("<p>" + "long " * 5000 + "</p>"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = html_text.extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts == {1: "Head & tail\nOne bold word\nTwo lines", 2: "Only", 3: "Plain\npage", 4: "", 5: "", 6: "broken <",
                     7: ("long " * 5000).strip()}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def wrapper_of(*pages: str) -> html_text.Part:
    outlines = [html_text.outline(html_text.read_page(p)[0])[0] for p in pages]
    return functools.reduce(html_text.align, outlines)


def test_alignment_makes_slots_optional_and_repeated_groups():
    one = "<div>Home</div><ul><li>x</ul><div>a</div><div>Rights</div>"
    two = "<div>Home</div><div>b</div><div>c</div><div>d</div><div>Rights</div>"
    assert html_text.expression(wrapper_of(one, two)) == "<div>=</div>(<ul>=</ul>)?(<div>#</div>)+<div>=</div>"
    assert html_text.expression(wrapper_of(one, one)) == "<div>=</div><ul>=</ul><div>=</div><div>=</div>"


def test_wrappers_stay_small_and_deep_or_wide_pages_pass():
    pages = ["".join(f"<div class={'abcdefgh'[k % 8]}{'xyz'[n * k % 3]}{'uvw'[n % 3]}>{n} {k}</div>" for k in range(n))
             for n in range(0, 400, 5)]
    assert len(wrapper_of(*pages).parts) <= html_text.WIDEST
    assert html_text.article_text("<div>" * 5000 + "deep" + "</div>" * 5000, None) == "deep"
    wide = "".join(f"<div>{n}</div>" for n in range(20000))
    assert html_text.article_text(wide, json.dumps(wrapper_of(wide, wide + "<p>more"))).count("\n") > 19000


def test_plain_elements_are_told_apart_by_what_varies(spark):
    """A made-up host whose template has no telling tags or labels."""
    def page(n: int, more: str = "") -> str:
        return (f"<body><div>Home News Contact</div><div><h1>Title {n}</h1><p>Story {n}.</p>{more}</div>"
                f"<div><a href=/1>Read {n + 1}</a> <a href=/2>Read {n + 2}</a></div><div>All rights reserved</div></body>")

    study = "<section class='related-work'><p>Others found <a href=/x>less</a>.</p></section>"
    rows = [(n, "http://plain.example/", page(n, study * (n == 3)), "mine") for n in range(6)]
    rows += [(3, "http://plain.example/", page(3, study), "mine")] * 9 + [
        (7, "http://tagged.example/", f"<article><p>Text</p>{study}<div class='related-posts'><a href=/y>Next</a></div></article>", "mine")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    for limit in (64 << 20, 0):
        got = html_text.extract_main_text(pages, limit).collect()
        assert len(got) == len(rows) and {r.host for r in got} == {"mine"}
        assert {(r.page_id, r.text) for r in got} == {
            (n, f"Title {n}\nStory {n}." + "\nOthers found less." * (n == 3)) for n in range(6)} | {(7, "Text\nOthers found less.")}


def test_last_stage_decodes_what_it_encodes(spark, model):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "en", "s", "a river of stones")], "doc_id long, lang string, source string, text string")
    row = corpus_pipeline.encode_documents(spark, docs, "").first()
    assert row.n_tokens == len(row.ids) and row.decoded_sha256 == hashlib.sha256(b"a river of stones").hexdigest()


def test_pipeline_keeps_document_columns(spark, sf001, model):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
    assert corpus_pipeline.run(spark, sf001).count() > 700


def test_stages_leave_other_columns_alone(spark, tmp_path):
    """Columns named as the operators' results; the texts are made up."""
    import corpus_pipeline

    spark.createDataFrame([("q", "one two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a text of its own", 0.9, "x", 7, 8, "y"), (2, "quite another one, token=abcdefgh", 0.1, "z", 6, 5, "w")],
                                 "doc_id long, text string, n_hit double, secrets string, kept_id int, n_chars long, item_ids string")
    other = docs.drop("text", "n_chars")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        assert sorted(after.drop("text", "n_chars").collect()) == sorted(other.collect())
