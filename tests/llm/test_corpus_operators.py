"""Corpus operators against brute force, exact round trips and planted cases. All texts are made up."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftwood.llm import bpe, interpolation, jobs, licenses, lines, minhash, packing, quality, sign_hashing, toxicity
from driftwood.llm.components import connected_components
from driftwood.llm.tokens import split_words

SCHEMA = "doc_id long, text string, source string, component_id string, score string, line string"
WORDS = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in ("n", "r", "st", "m")]


def _texts(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(12, 60))) for _ in range(n)]


def _near_copy(text, word="changed"):
    words = text.split()
    return " ".join([*words[:-1], word])


ODD = [None, "", " \t\n ", "one", "One", "one two", "é" * 3, "x " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts(40)
    texts += [texts[0], _near_copy(" ".join(texts[1:4])), " ".join(texts[1:4])] + ODD
    # Columns named like those of results must do no harm.
    return spark.createDataFrame([(i, t, f"s{i % 3}", "x", None, "y") for i, t in enumerate(texts)], SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(1, i) for i in range(40, 60)] + [(7, 7)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 31)}, 1: 1, **{i: 1 for i in range(40, 60)}}


@pytest.mark.parametrize("task_shingles", [2_000_000, 150])
def test_near_duplicates_equal_brute_force(docs, task_shingles):
    sets = {}
    for r in docs.collect():
        w = _words(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = minhash.near_duplicates(docs, shingle=4, task_shingles=task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(rows) == len(sets) and len(set(group.values())) == len(sets) - 3


def test_maximal_segments_equal_their_definition():
    def split(scores, start, end):
        best = max(((sum(scores[i:j]), -i, -(j - i)) for i in range(start, end) for j in range(i + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i, j = -best[1], -best[1] - best[2]
        return [*split(scores, start, i), (i, j - 1), *split(scores, j, end)]

    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.uniform(-3, 2.5) for _ in range(rng.randint(0, 12))]
        assert [s[:2] for s in toxicity.maximal_segments(np.array(scores, float))] == split(scores, 0, len(scores))


def test_toxicity_of_held_out_texts_and_odd_rows(spark, docs, empty):
    texts = _texts(900, seed=2)
    marked = [(t + " awfulword" * 2 if i % 5 == 0 else t, int(i % 5 == 0)) for i, t in enumerate(texts)]
    model = toxicity.fit_toxicity(spark.createDataFrame(marked[:600], "text string, toxic int"))
    held = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(marked[600:])], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(held, model).collect()}
    assert all((found[i].score >= 0.5) == bool(y) for i, (_, y) in enumerate(marked[600:]))
    assert found[0].passages[-1].last_word == len(marked[600][0].split()) - 1
    odd = toxicity.score_toxicity(docs, model)
    assert odd.count() == docs.count() and odd.where("score >= 0.5").count() == 0
    assert toxicity.filter_toxic(docs, model).columns == docs.columns
    untaught = toxicity.fit_toxicity(empty.select("text", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(docs, untaught).where("score >= 0.5").count() == 0


def test_quality_tells_junk_from_prose(spark, docs, empty):
    good = [". ".join(t.capitalize() + " the of and" for t in _texts(4, i)) + "." for i in range(300)]
    bad = ["WOW!!! BUY!!! " * 40 if i % 2 else "menu | home | " * 40 for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    model = quality.fit_quality(rows)
    found = {r.doc_id: r.quality for r in quality.score_quality(rows, model).collect()}
    assert min(found[i] for i in range(300)) > 0.5 > max(found[i] for i in range(300, 360))
    assert quality.score_quality(docs, model).count() == docs.count()
    assert quality.filter_quality(empty, quality.fit_quality(empty)).count() == 0


def test_only_lines_of_many_sites_go(spark, empty):
    texts = [f"own text number {i} is long enough\nshared line\n\nrare {i % 2}" for i in range(12)]
    rows = [(i, t, f"site{i}") for i, t in enumerate(texts)] + [(50, "shared line", "site0"), (51, None, None), (52, "", "site1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.remove_boilerplate(frame, min_sites=10).collect()}
    assert found == {**{i: t.replace("shared line\n", "") for i, t in enumerate(texts)}, 50: "", 51: None, 52: ""}
    assert {r.doc_id: r.text for r in lines.remove_boilerplate(frame, min_sites=13).collect()} == {r[0]: r[1] for r in rows}
    assert lines.remove_boilerplate(empty).count() == 0


def test_short_texts_lose_a_long_header_and_copied_documents_stay(spark):
    header = "a long header that stands above every page of these sites"
    rows = [(i, f"{header}\nown {i}", f"site{i}") for i in range(12)] + [(20 + i, "a copied story\nin two lines", f"site{i}") for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.remove_boilerplate(frame).collect()}
    assert found == {i: f"own {i}" if i < 20 else t for i, t, _ in rows}


def test_segments_of_a_long_harmless_text_take_linear_time():
    falling = np.tile([1.0, -1.5], 200_000)
    assert len(toxicity.maximal_segments(falling)) == 200_000


def test_pipeline_keeps_one_copy_of_an_article_and_drops_its_notice(spark, tmp_path):
    # Made-up documents; the near copies differ in their first line.
    texts = _texts(60, seed=8)
    story = "\n".join(texts[:6])
    docs = [(i, f"Site {i} reports\n{story}\ncookie notice", "en", f"site{i}") for i in range(12)]
    docs += [(100 + i, f"{t}\n{texts[i - 20]} {i}\n{texts[i - 30]} {i}\ncookie notice", "en", f"site{i % 15}") for i, t in enumerate(texts) if i >= 6]
    docs += [(None, "\n".join(_texts(4, seed=9)), "en", None), (500, None, None, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    cleaned = corpus_pipeline.drop_boilerplate(spark, rows, str(tmp_path)).checkpoint()
    assert cleaned.columns == rows.columns and cleaned.where("text like '%cookie notice%'").count() == 0
    kept = corpus_pipeline.drop_near_copies(spark, cleaned, str(tmp_path))
    assert kept.columns == rows.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == {0, None, 500} | {100 + i for i in range(6, 60)} and story in left[0]


def test_an_article_on_many_sites_stays_under_different_headers(spark):
    # The story and the pages are made up; all pages carry the same notice.
    story = "\n".join(f"line {i} of the story" for i in range(8))
    copies = [(i, f"header of site {i}\n{story}\ncookie notice", f"site{i}") for i in range(40)]
    pages = [(100 + i, "\n".join(f"page {i}, line {j}" for j in range(5)) + "\ncookie notice", f"site{i % 20}") for i in range(60)]
    odd = [(None, "cookie notice\nno id", "site1"), (7, f"header of site 7\n{story}\ncookie notice", "site7"), (None, None, None)]
    frame = spark.createDataFrame(copies + pages + odd, "_id long, row string, k1 string")
    found = lines.remove_boilerplate(frame, "_id", "row", "k1")
    assert found.columns == frame.columns
    expected = [(i, t and t.replace("\ncookie notice", "").replace("cookie notice\n", ""), s) for i, t, s in copies + pages + odd]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_near_copies_are_packed_apart(spark, tmp_path):
    text = " ".join(_texts(5))
    rows = [(1, text, "a"), (2, _near_copy(text), "b"), (3, "other words", "c"), (4, "", "e"), (5, " ", "f"), (6, None, "g")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = jobs.packed_sequences(spark, str(tmp_path)).collect()
    home = {r.doc_id: r.sequence_id for r in packed}
    assert len(packed) == 6 and home[1] != home[2]


def test_packing_keeps_every_word_and_relatives_apart(docs, empty):
    rows = packing.pack_documents(docs, capacity=100).collect()
    size, words = Counter(), Counter()
    for r in rows:
        size[r.sequence_id] += r.n_words
        words[r.doc_id] += r.n_words
    assert max(size.values()) <= 100
    assert words == {r.doc_id: len(_words(r.text)) + 1 for r in docs.collect()}
    home = {r.doc_id: r.sequence_id for r in rows}
    assert home[0] != home[40]  # copies of each other
    assert packing.pack_documents(empty).count() == 0


def test_language_model_counts_and_held_out_gain(spark, docs, empty):
    rows = interpolation.score_texts(docs, F.col("doc_id") % 4 != 0, shard_tokens=20_000).collect()
    tokens = {r.doc_id: [*_words(r.text), None] for r in docs.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 4 for w in t)
    total = sum(counts.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert len(rows) == len(tokens)
    assert interpolation.score_texts(empty, F.lit(True)).count() == 0
    assert {r.score for r in interpolation.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_encoding_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = tokenizers.Tokenizer.from_file(path), bpe.codec(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    letters = "aaaab bcn's  \n\t0123!!éüß漢\U0001f642 "
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) + rng.choice(["", "<|endoftext|>"])
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids and own.decode(ids) == text
    decoded = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert {r.doc_id: r.text for r in decoded} == {r.doc_id: r.text or "" for r in docs.collect()}


def test_license_notices_are_found_and_ordinary_text_is_not(spark, docs):
    notices = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "The driver lost his license."]
    rows = spark.createDataFrame([(100 + i, f"some words\n{t}") for i, t in enumerate(notices)], "doc_id long, text string")
    found = licenses.find_licenses(docs.select("doc_id", "text").unionByName(rows)).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(100, 1, "Apache-2.0"), (101, 1, "MIT")}


def test_wrapped_license_headers_are_found_once(spark):
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    bsd = """# Copyright (c) 2020, the authors
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    mpl = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    both = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0."
    plain = "The driver lost his\nlicense and was released\nby the general public."
    rows = spark.createDataFrame(list(enumerate([gpl, bsd, mpl, both, plain])), "doc_id long, text string")
    found = sorted((r.doc_id, r.line, r.family) for r in licenses.find_licenses(rows).collect())
    assert found == [(0, 1, "GPL"), (1, 2, "BSD"), (2, 0, "MPL-2.0"), (3, 0, "MIT"), (3, 1, "Apache-2.0")]


def test_notices_of_other_licenses_are_reported_as_unknown(spark):
    notices = ["Licensed under the Zope Public License, Version 2.1.", "Distributed under the Boost Software License, Version 1.0.",
               "This program and the accompanying materials\nare made available under the terms of the\nEclipse Public License v1.0.",
               "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"]
    plain = ["The shop was licensed under the old law.", "He was given permission to use the road.", None, ""]
    rows = spark.createDataFrame(list(enumerate(notices + plain)), "doc_id long, text string")
    found = sorted((r.doc_id, r.family) for r in licenses.find_licenses(rows).collect())
    assert found == [(i, licenses.UNKNOWN) for i in range(len(notices))]


def test_labellers_are_weighed_on_all_texts(spark):
    texts = [*_texts(60), "WOW WOW !!! ||| ### WOW", "12 34 56 78", "", None] * 3
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    cast, counts, shares = quality.vote_totals(rows, 64)
    words = split_words(pa.array(texts), lower=False)
    some = words.lengths > 0
    expected = Counter(map(tuple, quality.votes(quality.text_statistics(words))[some].tolist()))
    assert dict(zip(map(tuple, cast.tolist()), counts.tolist())) == expected
    direct = (quality.shape_counts(words, 64)[some] / words.lengths[some, None]).sum(axis=0)
    np.testing.assert_allclose(shares.sum(axis=0), direct)


def _vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((600, 16))
    points[300:340] = points[0] + 0.05 * rng.standard_normal((40, 16))
    points[400:430] = points[5]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (604, [1.0])]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("most", [4_000, 15])
def test_near_duplicate_vectors_equal_brute_force(spark, most):
    points, frame = _vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    rows = {r.vec_id: r for r in sign_hashing.near_duplicate_vectors(frame, most=most).collect()}
    assert len(rows) == 605 and all(rows[i].n_links == 0 and rows[i].kept for i in range(600, 605))
    assert [rows[i].n_links for i in range(600)] == (near.sum(axis=1) - 1).tolist()
    assert {rows[i].component_id for i in [0, *range(300, 340)]} == {0}


def test_near_duplicate_search_sends_little_of_each_vector():
    widths, tables = sign_hashing.table_shape(15_000_000, 0.9)
    points = np.random.default_rng(5).standard_normal((400, 64)) * np.where(np.arange(64) < 3, 40, 1)
    points[200:] = points[:200] + np.random.default_rng(6).standard_normal((200, 64)) * 2
    unit = sign_hashing.unit_rows(points)
    sketches = sign_hashing.sketch(unit)
    # All tables together take less than six times the room of the vectors as floats.
    assert tables * sketches.shape[1] <= 6 * 64 * 4
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert near.any() and sign_hashing.maybe_linked(sketches, None, 0.9)[near.any(axis=1)].all()
    unrelated = sign_hashing.unit_rows(np.random.default_rng(7).standard_normal((2000, 64)))
    assert sign_hashing.maybe_linked(sign_hashing.sketch(unrelated), None, 0.9).mean() < 0.01
