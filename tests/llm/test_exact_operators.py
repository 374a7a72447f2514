"""Manifest, exact search and conversation trie against direct computations on small tables, odd rows included."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwood.llm.merkle import folded_root, merkle_manifest, row_digest
from driftwood.llm.ordering import SUM, numbered, running
from driftwood.llm.pivot_search import exact_neighbours
from driftwood.llm.prefix_trie import prefix_trie


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Row numbers and running totals


def test_positions_and_totals_in_a_group_that_fills_most_tasks(spark):
    rows = [("hot", i, i % 7) for i in range(5000)] + [(None, i, 1) for i in range(40)] + [(f"g{i}", 0, 2) for i in range(200)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "name string, at int, value long").repartition(16)
    placed = numbered(table, "name", ["at"], ["at", "value"])
    assert placed.where("position <> at").count() == 0 and placed.count() == len(rows)
    for descending in (False, True):
        total = running(placed.where("name = 'hot'"), "name", "position", {"total": ("value", SUM)}, descending, segment=300)
        got = [r.total for r in total.orderBy(F.desc("position") if descending else "position").collect()]
        values = [i % 7 for i in range(5000)]
        assert got == np.cumsum(values[::-1] if descending else values).tolist()


# Manifest


def tree(leaves, fanout):
    """The root, and for every leaf the hashes left and right of its way up."""
    proofs, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + fanout, len(leaves))) for i in range(0, len(leaves), fanout)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf].append(("".join(leaves[i] for i in run if i < node), "".join(leaves[i] for i in run if i > node)))
        under = [[leaf for node in run for leaf in under[node]] for run in runs]
        leaves = [digest("".join(leaves[i] for i in run)) for run in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 2), (8, 4)])
def test_manifest_equals_a_tree_built_in_one_place(spark, fanout, levels):
    sizes = {None: 1, "": 2, "a": 37, "b": 128, "ä": 65, "z": 3}
    rows = [(i, lang, digest(f"{lang}{i}"), "kept") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, block string").repartition(5)
    got = {(r.lang, r.doc_id): r for r in merkle_manifest(table, fanout=fanout, levels=levels).collect()}
    assert len(got) == len(rows) and all(r.block == "kept" for r in got.values())
    langs = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([digest(f"{lang}{i}") for i in range(sizes[lang])], fanout) for lang in langs]
    root, over = tree([t[0] for t in trees], fanout)
    for lang, (subroot, proofs), above in zip(langs, trees, over):
        for i, proof in enumerate(proofs):
            row = got[lang, i]
            assert (row.subroot, row.root) == (subroot, root)
            assert [tuple(level) for level in row.proof] == proof + above


def test_manifest_proves_rows_and_tells_changed_ones(spark):
    docs = spark.createDataFrame([(1, "One"), (1, "One"), (None, None), (2, ""), (3, "three")], "doc_id long, lang string")
    leaves = docs.select("*", row_digest("doc_id", "lang").alias("leaf"), row_digest("doc_id", F.lower("lang")).alias("received"))
    assert leaves.where("doc_id is null").first().leaf == digest("--")
    assert leaves.where("doc_id = 3").first().leaf == digest("1:35:three")
    proven = merkle_manifest(leaves)
    assert proven.where(folded_root("leaf", "proof") != F.col("root")).count() == 0
    assert [r.doc_id for r in proven.where(folded_root("received", "proof") != F.col("root")).collect()] == [1, 1]
    assert merkle_manifest(leaves.limit(0)).count() == 0


# Exact search


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[50:150] = vectors[0]
    vectors[200] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (1040, [math.nan] * 6, "x"), (1060, [math.inf] * 6, "x"),
           (1080, [1.0], "x"), (None, [1.0] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, far string")
    whole = np.floor(64 * vectors).astype(int)
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    for sizes in ({}, {"block_rows": 30, "slice_queries": 7, "pivot_count": 4}):
        got = exact_neighbours(table, F.col("id") % 20 == 0, k=5, **sizes)
        assert sorted(map(tuple, got.collect())) == expected


def test_exact_search_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.0, 0.0]), (2, [-1.0, 0.5])], "vec_id long, embedding array<double>")
    got = exact_neighbours(table, F.col("id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 0), (0, 2, 2, 0)]
    assert exact_neighbours(table.limit(0), F.col("id") == 0).count() == 0
    assert exact_neighbours(table.where("vec_id = 0"), F.col("id") == 0).count() == 0


# Conversation trie


def trie(conversations):
    """The rows of the trie, from each conversation's list of turns."""
    members = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) == len(n) + 1 for m in below)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), digest(",".join(map(str, ends)))))
    return sorted(rows, key=lambda r: r[:2])


def test_trie_equals_brute_force(spark):
    # Made-up turns from a small alphabet, so that many conversations share openings or are equal.
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["é", "bb", ""])) for _ in range(rng.choice([1, 2, 2, 3, 6]))] for c in range(120)}
    conversations |= {c: [("user", "same")] * 3 for c in range(200, 260)} | {-7: [], 9000: []}
    rows = [(c, t or None, role or None, text or None, 1) for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody", 1)], "conv_id long, turn int, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, members).collect()), key=lambda r: r[:2]) == trie(conversations)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_trie_with_broadcast_parents_and_repeated_turns(spark, monkeypatch):
    monkeypatch.setattr("driftwood.llm.prefix_trie.MANY_CHILDREN", 2)
    # Made-up turns: two rows share a number and are ordered by role and text.
    conversations = {1: [("a", "x"), ("b", "w")], 2: [("a", "y")], 3: [("a", "z"), ("a", "z")], 4: [("a", "x"), ("b", "w")]}
    rows = [(c, 1, *said) for c, turns in conversations.items() for said in reversed(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=lambda r: r[:2]) == trie(conversations)
