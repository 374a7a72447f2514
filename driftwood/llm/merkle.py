"""Merkle manifest of a dataset: one hash that stands for all rows, and for every row a proof that it belongs.

The rows of a group, in order, are the leaves of a tree; the groups' roots are the leaves of another tree. Blocks of
consecutive rows build their own subtrees. Then the blocks swap roots round by round, as in a butterfly network: in
every round a block meets one block of each neighbouring subtree, so all of them hash the same ancestor. In
the end each block holds the root and all hashes that its proofs need; nothing is passed back down.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.llm.ordering import numbered

PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the columns' values, each written as its length in bytes, a colon and the value; nulls as a dash."""
    def field(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's root only if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all hashes of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _levels(leaves: list[str], fanout: int) -> list[list[str]]:
    """The nodes of a tree, level by level, from the leaves to the one at the top."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def _sorted_block(rows: pa.Table, leaf: str) -> tuple[pa.Table, list[str]]:
    rows = rows.sort_by("_position")
    return rows, rows.column(leaf).to_pylist()


def _swap_roots(blocks: DataFrame, fanout: int) -> DataFrame:
    """From ``node`` and ``path`` of every block to those at the top of its group's tree.

    ``group, block, blocks (in the group), node, path``. Before a round, the blocks of a subtree of ``width`` blocks all hold
    its root. A block meets those with its place in the other subtrees; a shorter last subtree
    sends one of its blocks to each place it lacks.
    """
    most, width = blocks.agg(F.max("blocks")).first()[0] or 1, 1
    while width < most:
        tree, place = F.expr(f"block div {width}"), F.expr(f"block % {width}")
        held = F.expr(f"blocks - (blocks - 1) div {width} * {width}")
        short = (tree == F.expr(f"(blocks - 1) div {width}")) & (tree % fanout > 0)
        places = F.when(short, F.sequence(place, F.lit(width - 1).cast("long"), held)).otherwise(F.array(place))
        sent = blocks.select("*", tree.alias("tree"), place.alias("place"), F.explode(places).alias("to"))
        own = F.when(F.col("to") == F.col("place"), F.struct("block", "blocks", "tree", "node", "path"))
        met = sent.groupBy("group", F.expr(f"tree div {fanout}").alias("above"), "to").agg(
            F.sort_array(F.collect_list(F.struct("tree", "node"))).alias("run"), F.collect_list(own).alias("own"))
        met = met.select("group", "run", F.explode("own").alias("own"))

        def beside(chosen) -> Column:
            return F.array_join(F.transform(F.filter("run", chosen), lambda m: m["node"]), "")

        level = F.struct(beside(lambda m: m["tree"] < F.col("own.tree")).alias("left"), beside(lambda m: m["tree"] > F.col("own.tree")).alias("right"))
        done = F.col("own.blocks") <= width
        blocks = met.select("group", "own.block", "own.blocks",
                            F.when(done, F.col("own.node")).otherwise(F.sha2(beside(lambda m: F.lit(True)), 256)).alias("node"),
                            F.when(done, F.col("own.path")).otherwise(F.concat("own.path", F.array(level))).alias("path"))
        width *= fanout
    return blocks


def _block_paths(placed: DataFrame, leaf: str, fanout: int, levels: int) -> DataFrame:
    """``group, block, node, path``: the root of each group's tree, and the way there from the top of each block."""
    def top(key: tuple, rows: pa.Table) -> pa.Table:
        tree = _levels(_sorted_block(rows, leaf)[1], fanout)
        return pa.table({"group": [key[0].as_py()], "block": [key[1].as_py()], "node": tree[-1], "height": [len(tree) - 1]})

    tops = placed.select("group", "block", "_position", leaf).groupBy("group", "block").applyInArrow(
        top, "group string, block long, node string, height long").checkpoint()
    counts = tops.groupBy("group").agg((F.max("block") + 1).alias("blocks"))
    # Every block of a larger tree has the same height; in a short one the top node is hashed alone up to there.
    alone = F.when((F.col("blocks") > 1) & (F.col("height") < levels), levels - F.col("height")).otherwise(0).cast("int")
    raised = F.aggregate(F.array_repeat(F.lit(0), F.col("alone")), F.col("node"), lambda node, _: F.sha2(node, 256))
    empty = F.struct(F.lit("").alias("left"), F.lit("").alias("right"))
    blocks = tops.join(counts, "group").withColumn("alone", alone).select(
        "group", "block", "blocks", raised.alias("node"), F.array_repeat(empty, F.col("alone")).cast(PROOF).alias("path"))
    return _swap_roots(blocks, fanout).select("group", "block", "node", "path")


def _with_proofs(placed: DataFrame, paths: DataFrame, leaf: str, fanout: int, names: list[str]) -> DataFrame:
    """The columns ``names`` of each row, with ``subroot``, ``root`` and ``proof``: its way up its block, then that of the block."""
    level = pa.struct([("left", pa.string()), ("right", pa.string())])

    def unfold(rows: pa.Table, path: pa.Table) -> pa.Table:
        rows, leaves = _sorted_block(rows, leaf)
        above = path.column("path")[0].as_py()
        tree = _levels(leaves, fanout)[:-1]
        proofs = []
        for row in range(len(leaves)):
            proof, at = [], row
            for nodes in tree:
                start = at - at % fanout
                proof.append({"left": "".join(nodes[start:at]), "right": "".join(nodes[at + 1:start + fanout])})
                at //= fanout
            proofs.append(proof + above)
        same = {c: pa.array([path.column(c)[0].as_py()] * len(leaves), pa.string()) for c in ("subroot", "root")}
        return pa.table({**{c: rows.column(c) for c in names}, **same, "proof": pa.array(proofs, pa.list_(level))})

    schema = T.StructType([placed.schema[c] for c in names]).add("subroot", "string").add("root", "string").add("proof", T.ArrayType(
        T.StructType().add("left", "string").add("right", "string")))
    return placed.groupBy("group", "block").cogroup(paths.groupBy("group", "block")).applyInArrow(unfold, schema)


def merkle_manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
                    fanout: int = 8, levels: int = 4) -> DataFrame:
    """``rows`` with ``subroot`` (its group's root), ``root`` (of all groups) and ``proof``.

    ``leaf_col`` holds each row's hash, see ``row_digest``. Within a group, leaves are ordered by id (null first, equal ids
    by hash), groups by name (null first, bytewise). Every ``fanout`` nodes in a row are hashed together, the rest of a
    level too, even a single one, until one node is left. ``proof`` lists for each level the hashes left and right of the
    row's node, each run joined. Repeated rows are leaves of their own; an empty table gives an empty manifest.
    Further columns are passed on; blocks hold ``fanout ** levels`` rows, so pass no long texts.
    """
    names = rows.columns
    packed = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("group"),
                         F.col(id_col).alias("_id"), F.col(leaf_col).alias("_leaf"), F.struct(*names).alias("_row")).checkpoint()
    width = fanout ** levels

    def placed(table: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
        return numbered(table, "group", order, keep, "_position").withColumn("block", F.expr(f"_position div {width}"))

    leaves = placed(packed, ["_id", "_leaf"], ["_leaf", "_row"])
    paths = _block_paths(leaves, "_leaf", fanout, levels).checkpoint()
    groups = paths.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("node").alias("_leaf"))
    tops = placed(groups, ["name"], ["name", "_leaf"])
    over = _block_paths(tops, "_leaf", fanout, levels).select("group", "block", F.lit("").alias("subroot"), F.col("node").alias("root"), "path")
    upper = _with_proofs(tops, over, "_leaf", fanout, ["name", "_leaf"]).select(F.col("name").alias("group"), "root", "proof")
    full = paths.join(upper, "group").select("group", "block", F.col("node").alias("subroot"), "root", F.concat("path", "proof").alias("path"))
    return _with_proofs(leaves, full, "_leaf", fanout, ["_row"]).select("_row.*", "subroot", "root", "proof")
