"""Near-duplicate embeddings by cross-polytope hashing.

In each of several tables a vector's key is the signed axis that it lies nearest to after a random projection, once or
more. Vectors that share a key in some table are compared in two steps. Sketches of four bits a component rule out most
vectors that have no near one, and never one that has. The exact cosine decides on the rest, so only these are sent whole.
Equal vectors are compared once, for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.components import connected_components
from driftwood.llm.vectors import matrix, usable_vectors

#: What is left of a cosine between sketches, at least, for usual vectors.
SKETCHED = 0.98


@lru_cache
def same_axis(width: int, cosine: float) -> float:
    """Probability that two vectors of the given cosine lie nearest to the same of ``2 * width`` signed axes, from 50,000 draws."""
    draws = np.random.default_rng(3).standard_normal((2, 50_000, width))
    a, b = draws[0], cosine * draws[0] + math.sqrt(1 - cosine ** 2) * draws[1]
    return float((_nearest_axis(a) == _nearest_axis(b)).mean())


def _nearest_axis(points: np.ndarray) -> np.ndarray:
    axis = np.abs(points).argmax(axis=-1)
    return 2 * axis + (np.take_along_axis(points, axis[..., None], -1)[..., 0] > 0)


def table_shape(count: int, cosine: float, missed: float = 1e-4) -> tuple[tuple[int, ...], int]:
    """Axes of each projection in a table, and number of tables: a pair of the given cosine shares no key with probability
    ``missed`` at most. Some hundreds to thousands of unrelated vectors share a key, more in larger tables, which then need
    fewer tables."""
    bits = max(math.log2(max(count, 1) / max(128, math.sqrt(count) / 2)), 2)
    parts = math.ceil(bits / 7)
    widths = (max(round(2 ** (bits / parts) / 2), 2),) * parts
    same = math.prod(same_axis(w, cosine * SKETCHED) for w in widths)
    return widths, math.ceil(math.log(missed) / math.log(1 - same))


@lru_cache(maxsize=2)
def _rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((length, length)))[0]


@lru_cache(maxsize=2)
def _projections(length: int, columns: int) -> np.ndarray:
    """Whole numbers, so that sums are exact and a sketch has the same keys wherever they are worked out."""
    return np.round(16 * np.random.default_rng(11).standard_normal((length, columns))).astype(np.float32)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    unit = vectors.astype(float)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def sketch(unit: np.ndarray) -> np.ndarray:
    """Two components a byte, each from -7 to 7 after a rotation that evens them out; then the angle to the vector in quarter degrees, rounded up."""
    turned = unit @ _rotation(unit.shape[1])
    levels = np.round(turned * (7 / np.abs(turned).max(axis=1, keepdims=True)))
    cosine = np.einsum("ij,ij->i", turned, levels) / np.linalg.norm(levels, axis=1)
    angle = np.ceil(4 * np.degrees(np.arccos(np.minimum(cosine, 1))) + 0.01).astype(np.uint8)
    nibbles = np.pad(levels, ((0, 0), (0, levels.shape[1] % 2))).astype(np.int8) + 8
    return np.column_stack([nibbles[:, ::2] * 16 + nibbles[:, 1::2].astype(np.uint8), angle]).astype(np.uint8)


def sketched_levels(sketches: np.ndarray) -> np.ndarray:
    packed = sketches[:, :-1]
    return np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1).astype(np.float32) - 8


def table_keys(sketches: np.ndarray, widths: tuple[int, ...], tables: int) -> np.ndarray:
    """The key of every sketch (row) in every table (column)."""
    levels = sketched_levels(sketches)
    projections = _projections(levels.shape[1], tables * sum(widths))
    keys = np.zeros((len(levels), tables), np.int64)
    for row in range(0, len(levels), 256):
        start = 0
        for width in widths:
            part = levels[row:row + 256] @ projections[:, start:start + tables * width]
            keys[row:row + 256] = keys[row:row + 256] * (2 * width) + _nearest_axis(part.reshape(len(part), tables, width))
            start += tables * width
    return keys


def maybe_linked(sketches: np.ndarray, sides: np.ndarray | None, cosine: float, earlier: np.ndarray | None = None) -> np.ndarray:
    """Whether each vector may have at least the given cosine with another one; with ``sides``, with one from another side.

    Vectors that share one of their ``earlier`` keys (columns) do not count for each other."""
    levels = sketched_levels(sketches)
    levels /= np.linalg.norm(levels, axis=1, keepdims=True)
    # Between two sketches lies at most the angle between the vectors and that of each to its sketch.
    widest = math.acos(cosine) + 2 * math.radians(sketches[:, -1].max() / 4)
    least = math.cos(min(widest, math.pi)) - 1e-4
    found = np.zeros(len(levels), bool)
    for start in range(0, len(levels), 512):
        near = levels[start:start + 512] @ levels[start:].T >= least
        np.fill_diagonal(near, False)
        if sides is not None:
            near &= sides[start:start + 512, None] != sides[None, start:]
        for key in earlier.T if earlier is not None else ():
            near &= key[start:start + 512, None] != key[None, start:]
        found[start:start + 512] |= near.any(axis=1)
        found[start:] |= near.any(axis=0)
    return found


def _linked(unit: np.ndarray, sides: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with at least the given cosine; with ``sides``, only pairs from different sides."""
    rows, columns = [], []
    for start in range(0, len(unit), 2000):
        i, j = np.nonzero(unit[start:start + 2000] @ unit.T >= cosine - 1e-9)
        i += start
        keep = (i < j) if sides is None else (i < j) & (sides[i] != sides[j])
        rows.append(i[keep])
        columns.append(j[keep])
    i, j = np.concatenate(rows), np.concatenate(columns)
    close = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
    return i[close], j[close]


def _bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of a binary column, all of one length, as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    start, end = np.frombuffer(column.buffers()[1], np.int32)[[column.offset, column.offset + len(column)]]
    return np.frombuffer(column.buffers()[2], np.uint8)[start:end].reshape(len(column), -1)


def _by_bucket(rows: pa.Table) -> tuple[pa.Table, list[tuple[int, int]]]:
    rows = rows.combine_chunks().sort_by([("bucket", "ascending"), ("node", "ascending")])
    edges = [0, *(np.flatnonzero(np.diff(rows.column("bucket").to_numpy())) + 1).tolist(), len(rows)]
    return rows, list(zip(edges, edges[1:]))


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                           most: int = 8_000, task_rows: int = 20_000) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it is that id). Vectors that are null, zero
    or not finite link with nothing, nor do those of another length than most. Further columns are ignored.

    Vectors that share a key are compared in blocks of ``most``, however many they are.
    """
    vectors = usable_vectors(table, id_col, vector_col)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sketches = sketch(unit_rows(matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "f1", "f2")), pa.array([s.tobytes() for s in sketches], pa.binary())],
                                                 ["id", "f1", "f2", "sketch"])

    prints = vectors.select("id", F.xxhash64("vector").alias("f1"), F.hash("vector").alias("f2"), "vector")
    prints = prints.mapInArrow(sketched, "id long, f1 long, f2 int, sketch binary").checkpoint()
    classes = prints.groupBy("f1", "f2").agg(F.min(F.struct("id", "sketch")).alias("least"), F.count("*").alias("size"))
    classes = classes.select("f1", "f2", F.col("least.id").alias("node"), "size", "least.sketch").checkpoint()
    count = classes.count()
    widths, tables = table_shape(count, cosine)

    def key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = table_keys(_bytes(batch.column("sketch")), widths, tables)
                found, n = np.unique(keys * tables + np.arange(tables), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found % tables, pa.int32()), pa.array(found // tables), pa.array(n)], ["table", "key", "n"])

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = table_keys(_bytes(batch.column("sketch")), widths, tables)
                each = pa.array(np.repeat(np.arange(len(keys)), tables))
                yield pa.RecordBatch.from_arrays([batch.column("node").take(each), batch.column("sketch").take(each),
                                                  pa.array(np.tile(np.arange(tables), len(keys)), pa.int32()), pa.array(keys.ravel())],
                                                 ["node", "sketch", "table", "key"])

    nodes = classes.select("node", "sketch")
    crowded = nodes.mapInArrow(key_counts, "table int, key long, n long").groupBy("table", "key").agg(F.sum("n").alias("n")).where(F.col("n") > most)
    blocks = F.coalesce(F.ceil(F.col("n") / most), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    # Block i of a key meets block j in the comparison (i, j) with i <= j.
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    placed = nodes.mapInArrow(slots, "node long, sketch binary, table int, key long").join(F.broadcast(crowded), ["table", "key"], "left")
    placed = placed.select("node", "sketch", "table", own.alias("own"), "key", F.explode(meets).alias("m")).select(
        "node", "sketch", "table", "own", F.xxhash64("table", "key", "m").alias("bucket"), (F.col("m.i") != F.col("m.j")).alias("across"))
    task = F.pmod("bucket", F.lit(max(1, -(-count * tables // task_rows))))

    def choose(rows: pa.Table) -> pa.Table:
        rows, buckets = _by_bucket(rows)
        own, across, number = (rows.column(c).to_numpy() for c in ("own", "across", "table"))
        sketches, chosen = _bytes(rows.column("sketch")), []
        for a, b in buckets:
            met = a + np.flatnonzero(maybe_linked(sketches[a:b], own[a:b] if across[a] else None, cosine))
            if len(met):
                # A pair is decided on in the first table that brings it together.
                earlier = table_keys(sketches[met], widths, tables)[:, :number[a]]
                chosen.append(met[maybe_linked(sketches[met], own[met] if across[a] else None, cosine, earlier)])
        return rows.take(pa.array(np.concatenate(chosen or [np.empty(0, np.int64)])))

    def compare(rows: pa.Table) -> pa.Table:
        rows, buckets = _by_bucket(rows)
        node, size, number, own, across = (rows.column(c).to_numpy() for c in ("node", "size", "table", "own", "across"))
        unit, sketches = unit_rows(matrix(rows.column("vector"))), _bytes(rows.column("sketch"))
        out = []
        for a, b in buckets:
            i, j = _linked(unit[a:b], own[a:b] if across[a] else None, cosine)
            if not len(i):
                continue
            root, before = np.arange(b - a), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, j, root[i])
                np.minimum.at(root, i, root[j])
            # A pair counts in the first table that brings it together.
            keys = table_keys(sketches[a:b], widths, tables)
            first = np.concatenate([(keys[i[s:s + 100_000]] == keys[j[s:s + 100_000]]).argmax(axis=1) for s in range(0, len(i), 100_000)])
            new = first == number[a]
            links = np.bincount(i[new], size[a + j[new]], b - a) + np.bincount(j[new], size[a + i[new]], b - a)
            met = np.unique(np.concatenate([i, j]))
            out.append((node[a + met], node[a + root[met]], links[met].astype(np.int64)))
        parts = [np.concatenate([o[c] for o in out] or [np.empty(0, np.int64)]) for c in range(3)]
        return pa.table(dict(zip(("a", "b", "links"), parts)))

    chosen = placed.withColumn("task", task).groupBy("task").applyInArrow(
        lambda rows: choose(rows).select(["node", "sketch", "table", "own", "bucket", "across"]),
        "node long, sketch binary, table int, own int, bucket long, across boolean").checkpoint()
    # Vectors go in the type they came in: floats take half the room of doubles.
    whole = vectors.select(F.col("id").alias("node"), F.col("vector").cast(table.schema[vector_col].dataType).alias("vector"))
    whole = whole.join(chosen.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).join(classes.select("node", "size"), "node")
    found = chosen.join(whole, "node").withColumn("task", task).groupBy("task").applyInArrow(compare, "a long, b long, links long").checkpoint()
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found).withColumnRenamed("id", "node")
    known = classes.drop("sketch").join(links, "node", "left").join(groups, "node", "left")
    known = prints.select("id", "f1", "f2").join(known, ["f1", "f2"]).select(
        "id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component_id", "node").alias("component"))
    every = table.select(F.col(id_col).cast("long").alias("id")).join(known.dropDuplicates(["id"]), "id", "left")
    component = F.coalesce("component", "id")
    return every.select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("id") == component).alias("kept"))
