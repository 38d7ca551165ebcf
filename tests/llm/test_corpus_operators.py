"""Text operators against brute-force versions over rows built here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedflow.llm import (
    components,
    decontamination,
    licenses,
    quality,
    repeats,
    secrets,
    sharding,
    simhash,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_rows(n: int = 120, seed: int = 5) -> list[tuple]:
    """Made-up texts: shared passages, copies, and null, empty, blank, long and repeated rows."""
    r = random.Random(seed)
    words = ["of", "the", "and", "Élan", "naïve", "river", "stone", "日本", "ox", "gather", "lamp."]
    passages = [" ".join(r.choice(words) for _ in range(r.randrange(5, 60))) for _ in range(8)]
    texts = ["\n".join(r.choice(passages) if r.random() < 0.4 else " ".join(r.choices(words, k=r.randrange(30)))
                       for _ in range(r.randrange(6))) for _ in range(n)]
    texts += [None, "", " \n\t ", "x" * 5000, "a " * 3000, texts[0], texts[0] + " end", texts[1] + "\n" + texts[2]]
    rows = [(i, t, "en", "hot" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[4], (None, "no id at all", "en", "s", 12)]


@pytest.fixture(scope="module")
def rows():
    return invented_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_quality_counts_match_a_plain_count(docs, rows):
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        hit = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(hit), len(words) < 50 or 100 * len(hit) > 50 * len(words))

    got = quality.judge_quality(docs)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert counted(got, *names) == Counter((r[0], *plain(r[1])) for r in rows)
    assert got.where("base_failed and kept").count() == 0


def test_votes_separate_junk_from_prose(spark):
    r = random.Random(1)
    words = ["river", "stone", "lamp", "the", "and", "of", "garden"]
    good = [" ".join(r.choices(words, k=120)) + str(i) for i in range(60)]
    junk = [" ".join(w + r.choice(["%%%", "$$$"]) for w in r.choices(words, k=120)) + str(i) for i in range(20)]
    rows = [(i, t) for i, t in enumerate(good + junk)]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in got.where("quality >= 0.5").collect()} == set(range(60))


def test_benchmark_hits_match_window_search(spark, docs, rows):
    def words(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    items = [(1, rows[0][1]), (2, rows[3][1]), (2, rows[3][1]), (3, "lamp of THE"), (4, None), (5, " .. "), (None, "ox-ox ox"), (10, rows[7][1])]
    expected = Counter()
    for r in rows:
        w, hit, found = words(r[1]), set(), set()
        for item, text in items:
            v = words(text)
            for k in range(max(1, len(v) - 9) if v else 0):
                window = v[k:k + 10]
                for i in range(len(w) - len(window) + 1):
                    if w[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(item)
        expected[r[0], len(w), len(hit), ",".join(sorted(str(x) for x in found - {None}))] += 1
    got = decontamination.mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert counted(got.withColumn("item_ids", F.concat_ws(",", "item_ids")), "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_benchmark_in_parts_and_spans(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Ö, one Two-three! four"), (2, "five six")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["one two three", "six", "seven"])], "item_id long, text string")
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 8)
    got = {r.doc_id: r for r in decontamination.mark_contamination(docs, items).collect()}
    assert [tuple(s) for s in got[1].spans] == [(3, 16)] and got[2].item_ids == ["1"]


def plain_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    got = simhash.near_duplicate_groups(docs)
    assert counted(got, "doc_id", "fingerprint", "component_id") == Counter(
        (r[0], p - (1 << 64) if p >> 63 else p, first[g]) for r, p, g in zip(rows, prints, group, strict=True))


def test_chunks_of_a_crowded_block_lose_no_link(spark, monkeypatch):
    r = random.Random(2)
    base = r.getrandbits(63)
    prints = {base ^ (1 << r.randrange(12)) ^ (1 << r.randrange(12)) ^ (1 << r.randrange(12)) for _ in range(200)}
    monkeypatch.setattr(simhash, "CHUNK", 16)
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    got = components.connected_components(links).collect()
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {p: new if g == old else g for p, g in group.items()}
    sizes = Counter(group.values())
    assert {tuple(x) for x in got} == {(p, g) for p, g in group.items() if sizes[g] > 1}


def test_one_document_of_each_component_stays(spark):
    texts = ["red stones in the river", "a lamp lit the garden", "oxen gather at dawn today"]
    rows = [(None, t) for t in texts] + [(None, texts[0]), (1, "first text of an id"), (1, "quite another one, same id"), (2, "first text of an id")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert counted(kept, "doc_id", "text") == Counter(set(rows[:-1]))


def test_links_count_the_sign_bit_once():
    base = 0x1234_5678_9ABC_DEF0
    for bits, near in [((63,), True), ((63, 0), True), ((63, 40, 7), True), ((63, 40, 7, 1), False), (range(53, 64), False)]:
        pair = sorted([base, (base ^ sum(1 << b for b in bits)) - (1 << 64)])
        assert simhash.spanning_links(pair, 3) == ([tuple(pair)] if near else [])


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(60)] + [(7, 7), (3, 2)]
    got = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(60)}


def test_resharding_is_even_and_moves_little(docs, rows):
    old = F.when(F.col("source").isNull(), None).otherwise(F.col("doc_id") % 3)
    got = sharding.Resharding(docs, old, 5).places().collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len((r[1] or "").encode()) + 8) for r in rows)
    # Every old shard that is full keeps all the rows that it may.
    kept = Counter(r.shard for r in got if r.old_shard == r.shard)
    had = Counter(r.old_shard for r in got)
    assert all(kept[s] == min(had[s], len(slots[s])) for s in range(3))


def test_flow_takes_the_cheaper_way():
    edges = [("s", "a", 4, 0), ("s", "b", 4, 0), ("a", "x", 9, 5), ("a", "y", 9, 1), ("b", "y", 9, 2), ("x", "t", 4, 0), ("y", "t", 4, 0)]
    flow = sharding.min_cost_flow(edges, "s", "t")
    assert flow["a", "x"] == 4 and flow["b", "y"] == 4 and ("a", "y") not in flow


def test_no_cheaper_plan_exists():
    """Against every choice of the shards that get a spare row; each then gives up its smallest rows."""
    r = random.Random(8)
    for _ in range(200):
        shards = r.randrange(1, 5)
        blocks = [(old, size, rows, rows * size) for old in [None, *range(shards + 1)] for size in (1, 5, 20) if (rows := r.randrange(4))]
        total = sum(b[2] for b in blocks)
        sizes = {old: sorted(b[1] for b in blocks if b[0] == old for _ in range(b[2])) for old in [None, *range(shards + 1)]}
        homeless = sum(sizes[None]) + sum(sizes[shards])
        best = min(homeless + sum(sum(sizes[s][:max(0, len(sizes[s]) - total // shards - (s in spare))]) for s in range(shards))
                   for spare in combinations(range(shards), total % shards))
        plans, _ = sharding.plan_moves(blocks, shards)
        assert best == sum((b[2] - p["stay"]) * b[1] for b, p in zip(blocks, plans, strict=True))


def test_even_shards_stay_as_they_are(spark):
    docs = spark.createDataFrame([(i, "t", "en", "s", 1) for i in range(8)], SCHEMA)
    placed = sharding.Resharding(docs, F.when(F.col("doc_id") == 0, 0).when(F.col("doc_id") < 3, 1).when(F.col("doc_id") < 5, 2).otherwise(3), 4).places()
    assert placed.where("old_shard != shard").count() == 1
    even = spark.createDataFrame([(i, "t", "en", "s", 1) for i in range(3)], SCHEMA)
    assert sharding.Resharding(even, F.when(F.col("doc_id") == 0, 0).otherwise(1), 2).places().where("old_shard != shard").count() == 0


def test_triggers_of_texts_longer_than_a_place_holds(monkeypatch):
    """Parts of 32 places: each window's least hash is found, the first of equal ones."""
    monkeypatch.setattr(repeats, "PLACE_BITS", 5)
    hashes = np.random.default_rng(4).integers(0, 40, 500).astype(np.uint64) << np.uint64(5)
    for width in (1, 2, 7, 8, 20):
        want = [i + int(np.argmin(hashes[i:i + width])) for i in range(len(hashes) - width + 1)]
        assert repeats.least_places(hashes, width).tolist() == want


def test_changed_shards_are_written_whole(spark, tmp_path):
    rows = [(i, "t" * i, "en", "s", i) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sharding.Resharding(docs, F.when(F.col("doc_id") < 5, 0).otherwise(1), 4).write_changed(str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15


def test_repeated_rows_are_written_once_each(spark, rows, tmp_path):
    twice = rows + rows[:9] * 2 + [(r[0], r[1], "de", r[3], r[4]) for r in rows[:9]]
    spark.createDataFrame(twice, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.balanced_shards(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((r[0], len((r[1] or "").encode()) + 8) for r in twice)
    assert len({(r.shard, r.slot) for r in got}) == len(twice)
    table = spark.createDataFrame(twice, SCHEMA)
    sharding.Resharding(table, F.lit(None), 4).write_changed(str(tmp_path / "out"))
    assert counted(spark.read.parquet(str(tmp_path / "out")), *table.columns) == Counter(twice)


# The credentials below are made up for the test.
SECRET_TEXTS = [
    'é password: "hunter2hunter" and token=short', "AKIA" + "Q7" * 8 + " x AKIA123", "deadbeef" * 3 + "0 " + "deadbeef" * 2,
    "secret=token=token:abcdefgh", "API_KEY = '0a1b2c3d4e5f60718293a4b5c6d7'", "blob kJ8s2LqP0vZx7RtYb3NwE5mD end", "", None,
    "00000000-1111-2222-3333-444444444444 part-number-12345678 zzzzzzzzzzzzzzzzzzzzzzzz1", "x" * 3000 + " passwd=abcdef"]


def test_secret_spans_match_plain_patterns(spark):
    kinds = [("assign", re.compile(secrets.ASSIGN, re.A)), ("access", re.compile(r"AKIA[A-Z0-9]+")), ("hex", re.compile(r"[0-9a-f]+"))]

    def plain(text):
        found = [(m.start(), k, m.end(), name) for k, (name, p) in enumerate(kinds) for m in p.finditer(text or "")
                 if len(m[2] if name == "assign" else m[0]) >= (6, 20, 24)[k]]
        return [(s, e, n) for s, _, e, n in sorted(found)]

    docs = spark.createDataFrame(list(enumerate(SECRET_TEXTS)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert {i: [s for s in v if s[2] != "entropy"] for i, v in got.items()} == {i: plain(t) for i, t in enumerate(SECRET_TEXTS)}
    assert (5, 29, "entropy") in got[5] and not got[8]
    clean = secrets.find_secrets(docs).select(secrets.redacted(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert clean[5].t == "blob [SECRET] end" and clean[7].t is None and clean[9].t == "x" * 3000 + " [SECRET]"


def test_random_letters_are_secret_and_names_are_not(spark):
    # The keys are random letters made up for the test.
    r = random.Random(3)
    keys = ["".join(r.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=32)) for _ in range(100)]
    names = ["AbstractSingletonProxyFactoryBean", "getElementsByTagNameAndClass", "Users/Shared/Documents/Projects",
             "Rindfleischetikettierungsgesetz", "the-Quick-Brown-Fox-Jumps"]
    docs = spark.createDataFrame([(f"key {k} end",) for k in keys] + [(n,) for n in names], "text string")
    found = {r.text for r in secrets.find_secrets(docs).where("exists(secrets, s -> s.kind = 'entropy')").collect()}
    assert found.isdisjoint(names) and len(found) >= 97


def test_peak_entropy_matches_recounted_windows(spark):
    r = random.Random(4)
    strings = ["".join(r.choices("abcdef0123XYZ", k=r.randrange(20, 60))) for _ in range(20)]
    df = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.peak_entropy(F.col("s")).alias("h"))
    for row in df.collect():
        windows = [Counter(row.s[i:i + 20]) for i in range(len(row.s) - 19)]
        assert row.h == pytest.approx(max(-sum(c / 20 * math.log2(c / 20) for c in w.values()) for w in windows))


def test_licenses(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
    source = "1. Redistributions of source code must retain the above copyright notice,\nthis list of conditions and the following disclaimer.\n"
    binary = "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    texts = {1: "Some prose |\nReleased under the MIT License.", 2: bsd + source + binary, 3: bsd + binary + " " + source, 4: None, 5: "",
             6: "# SPDX-License-Identifier: Apache-2.0\ncode", 7: "I lost my driving license."}
    got = {r.doc_id: r.licenses for r in licenses.recognise_licenses(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: [], 4: [], 5: [], 6: ["Apache-2.0"], 7: []}


GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

It is distributed in the hope that it will be useful."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
NOTICES = [
    ("GPL-2.0", GNU.format("program", ";", "General Public", ";", "2")),
    ("GPL-3.0", GNU.format("program", ":", "General Public", ",", "3")),
    ("GPL-3.0", GNU.format("program", ";", "General Public", ";", "3")),
    ("LGPL-2.1", GNU.format("library", ";", "Lesser General Public", ";", "2.1")),
    ("LGPL-3.0", GNU.format("library", ":", "Lesser General Public", ",", "3")),
    ("AGPL-3.0", GNU.format("program", ":", "Affero General Public", ",", "3")),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""),
    ("BSD-2-Clause", BSD),
    *[("BSD-3-Clause", BSD + BSD_NAMES.format(n)) for n in ("the copyright holder", "the University", "Example Inc.", "会社")],
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
]


def test_every_rule_finds_its_standard_notice(spark):
    assert {n for n, _ in NOTICES} == set(licenses.RULES)
    texts = [(n, t) for n, t in NOTICES]
    texts += [(n, "/*\n * Copyright 2020 Somebody\n *\n * " + t.replace("\n", "\n * ") + "\n */\nint x;") for n, t in NOTICES]
    got = licenses.recognise_licenses(spark.createDataFrame(texts, "name string, text string")).collect()
    assert [(r.name, r.licenses) for r in got if r.licenses != [r.name]] == []


def test_very_long_texts_are_scanned_whole(spark):
    """Texts made up of thousands of known sentences, or of one path with thousands of parts."""
    bsd = dict(NOTICES)["BSD-2-Clause"]
    texts = [(1, "This program is free software; " * 20_000 + "\n\n" + dict(NOTICES)["GPL-3.0"]), (2, f"{bsd}\n\n" * 1000),
             (3, "/".join(["part"] * 20_000)), (4, "/".join(["part"] * 20_000) + " " + "0f1e2d3c" * 4)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = secrets.find_secrets(licenses.recognise_licenses(docs)).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["GPL-3.0"], ["BSD-2-Clause"], [], []]
    assert [[s.kind for s in r.secrets if s.kind != "entropy"] for r in found] == [[], [], [], ["hex"]]


def test_known_license_sentences_are_marked():
    known = [*licenses.SENTENCES.values(), *(f"under {n}" for names in licenses.NAMES.values() for n in names)]
    pattern = re.compile(licenses.MARKERS)
    assert all(pattern.search(s + " ") for s in known)


def test_removed_repeats_match_a_search_of_all_stretches(docs, rows):
    first, expected = {}, {}
    ordered = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    for doc, text, *_ in ordered:
        data, doc = (text or "").encode(), -1 if doc is None else doc
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if first.setdefault(data[i:i + 100], (doc, i)) < (doc, i):
                gone[i:i + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = repeats.remove_repeats(docs)
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {-1 if r.doc_id is None else r.doc_id: tuple(r[n] for n in names) for r in got.collect()} == expected
    assert got.count() == len(rows)


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    made = [quality.judge_quality(empty), decontamination.mark_contamination(empty, items), simhash.near_duplicate_groups(empty),
            sharding.Resharding(empty, F.lit(0), 3).places(), secrets.find_secrets(empty), licenses.recognise_licenses(empty),
            repeats.remove_repeats(empty)]
    assert [d.count() for d in made] == [0] * len(made)


def test_clashing_extra_columns_are_replaced(docs, spark):
    items = spark.createDataFrame([(1, "of the")], "item_id long, text string")
    clash = docs.withColumns({c: F.lit("old") for c in ("n_words", "n_hit", "secrets", "licenses", "fingerprint", "shard", "doc", "ids")})
    assert dict(quality.judge_quality(clash).dtypes)["n_words"] == "bigint"
    assert dict(decontamination.mark_contamination(clash, items).dtypes)["n_hit"] == "bigint"
    assert secrets.find_secrets(clash).where("size(secrets) > 0").count() == 0
    assert licenses.recognise_licenses(clash).where("size(licenses) > 0").count() == 0
    assert simhash.near_duplicate_groups(clash).count() == repeats.remove_repeats(clash).count() == docs.count()
    assert sharding.Resharding(clash, F.lit(1), 3).places().count() == docs.count()
