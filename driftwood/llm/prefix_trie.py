"""The trie of conversations: which openings they share, and what computing each opening once would save.

Identical conversations collapse into one sequence with a weight and the list of conversations that end there.
Only one of each then lists its openings. Sequences that are no proper opening of another are
the leaves. A node is known by a 128-bit hash of its turns, so no opening is ever written out or compared whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.ordering import SUM, XOR, numbered, running

NODE = ["p1", "p2", "depth"]
#: Ids in one piece of an end list: those of a range this wide.
PIECE = 4096
#: Nodes with more children than this are few, at most one in so many, and are broadcast to their children.
MANY_CHILDREN = 100_000


def openings(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """A row for every turn: the node (``p1, p2, depth``) that the conversation reaches with it, and its parent."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), said[0].alias("role"), said[1].alias("text"),
        F.xxhash64(*said).alias("h1"), F.xxhash64(*reversed(said), F.lit(1)).alias("h2"), F.length(said[1]).cast("long").alias("chars"))
    placed = numbered(rows, "conv", ["turn", "role", "text"], ["h1", "h2", "chars"])
    marked = placed.select("conv", "position", "chars", F.xxhash64("h1", "position").alias("h1"), F.xxhash64("h2", "position").alias("h2"))
    chained = running(marked, "conv", "position", {"p1": ("h1", XOR), "p2": ("h2", XOR)})
    return chained.select("conv", (F.col("position") + 1).alias("depth"), "p1", "p2", "chars",
                          F.col("p1").bitwiseXOR(F.col("h1")).alias("parent1"), F.col("p2").bitwiseXOR(F.col("h2")).alias("parent2"))


def end_lists(ends: DataFrame) -> DataFrame:
    """The conversations that end at each node, ascending, in pieces: ``p1, p2, depth, piece, ids``."""
    piece = F.floor(F.col("conv") / PIECE).alias("piece")
    return ends.groupBy(*NODE, piece).agg(F.sort_array(F.collect_list("conv")).alias("ids"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every node's ids, joined by commas; the pieces come in order, node by node."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([v], t) for v, t in zip(node, (pa.int64(), pa.int64(), pa.int64()))), pa.array([digest.hexdigest()])],
                                          [*NODE, "ends_sha256"])

    for batch in batches:
        for *at, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "text"))):
            if at != node:
                if node:
                    yield row()
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if node:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``, from the empty one (depth 0) to whole ones.

    ``conv_id`` is the smallest conversation with that opening, ``parent_conv_id`` that of the opening one turn shorter.
    ``n_convs`` conversations share it, it goes on in ``n_children`` ways and ends in ``n_leaves`` openings that go on in none.
    ``saved_tokens`` counts, in code points, the texts that need not be computed again if each opening at or below it is computed once.
    ``ends_sha256`` stands for the conversations that end there: ``end_lists`` gives them.

    Turns are ordered by ``turn_col``, null first; equal numbers by role and text. A null role or text is an empty one.
    Rows without a conversation are left out. ``conversations`` may name further ones, without any turn. Without conversations, there
    are no rows. Other columns are ignored.
    """
    rows = openings(turns, conv_col, turn_col, role_col, text_col).checkpoint()
    nothing = [F.lit(0).cast("long").alias(c) for c in NODE]
    known = rows.select("conv", *NODE)
    if conversations is not None:
        ids = conversations.where(F.col(conv_col).isNotNull())
        known = known.unionByName(ids.select(F.col(conv_col).cast("long").alias("conv"), *nothing))
    ends = known.groupBy("conv").agg(F.max_by(F.struct(*NODE), "depth").alias("node")).select("conv", "node.*").checkpoint()

    # Each sequence lists its openings once, through its smallest conversation.
    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv").alias("conv")).checkpoint()
    weights = sequences.select("conv", "weight", F.col("depth").alias("length"))
    listed = rows.join(weights, "conv").unionByName(sequences.select(
        "conv", *nothing, F.lit(0).cast("long").alias("chars"), F.lit(None).cast("long").alias("parent1"), F.lit(None).cast("long").alias("parent2"),
        "weight", F.col("depth").alias("length"))).checkpoint()
    leaves = sequences.join(listed.where("depth < length").select(*NODE).distinct(), NODE, "left_anti")
    listed = listed.join(leaves.select("conv", F.lit(1).cast("long").alias("leaf")), "conv", "left").fillna(0, ["leaf"])
    nodes = listed.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        *[F.first(c).alias(c) for c in ("chars", "parent1", "parent2")]).checkpoint()

    # What a node saves is booked once, on the sequence of its smallest conversation, and summed from the end up.
    saving = nodes.select("conv", "depth", (F.col("chars") * (F.col("n_convs") - 1)).alias("saving"))
    booked = listed.select("conv", *NODE).join(saving, ["conv", "depth"], "left").fillna(0, ["saving"])
    below = running(booked, "conv", "depth", {"saved": ("saving", SUM)}, descending=True)
    saved = below.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"))

    up = [F.col("parent1").alias("p1"), F.col("parent2").alias("p2"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").select(*up).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    full = nodes.join(saved, NODE).join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()
    parents = full.where("n_children > 0").select(F.col("p1").alias("parent1"), F.col("p2").alias("parent2"), (F.col("depth") + 1).alias("depth"),
                                                  F.col("conv").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.where(F.col("n_children") > MANY_CHILDREN).drop("n_children"))
    small = parents.where(F.col("n_children") <= MANY_CHILDREN).drop("n_children")
    key = ["parent1", "parent2", "depth"]
    named = full.join(large, key).unionByName(full.join(large, key, "left_anti").join(small, key, "left"), allowMissingColumns=True)

    pieces = end_lists(ends).select(*NODE, "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("text"))
    digests = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(_list_digests, "p1 long, p2 long, depth long, ends_sha256 string")
    return named.join(digests, NODE, "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
