"""Exact nearest neighbours by inner product, with a table of distances to pivots.

A distance to a pivot bounds the distance between a vector and a query from below, by the triangle inequality. The
largest of these bounds over all pivots rules vectors out before they are compared: first whole blocks,
whose least and greatest distance to each pivot are known, then single vectors, taken in the order of their
bounds until no other can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.vectors import matrix, vector_lists

#: Vectors longer than the root of this take no part; below it, every inner product fits a 64-bit integer.
MOST_SQUARED = 2.0 ** 62
#: Pivots are chosen from this many vectors, drawn by a hash of the id.
PIVOT_SAMPLE = 2_000
#: Rounding errors of bounds, as a share of the squared lengths they come from.
SLACK = 1e-6


@dataclass
class Pivots:
    """``points`` far from each other; ``longest`` is the length that one more coordinate gives every vector.

    With equal lengths, the nearest vector is the one with the largest inner product."""

    points: np.ndarray
    longest: float

    def distances(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        own = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest ** 2 - own, 0))
        lifted = np.column_stack([vectors, rest])
        lengths = np.einsum("ij,ij->i", lifted, lifted)
        squared = lengths[:, None] + np.einsum("ij,ij->i", self.points, self.points) - 2 * lifted @ self.points.T
        return np.sqrt(np.maximum(squared, 0))

    def most(self, squared_length: float, gap: np.ndarray) -> np.ndarray:
        """No vector at least ``gap`` away from a query has a greater inner product with it."""
        both = squared_length + self.longest ** 2
        return (both - gap ** 2) / 2 + SLACK * both


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id`` and ``vector``, every component x as floor(scale * x).

    Left out: vectors that are null, hold null or non-finite components, are too long for 64-bit inner products, or have
    another number of components than most. Zero vectors stay.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    short = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x * scale) * (x * scale)) < MOST_SQUARED / 4
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))).where(short)
    whole = rows.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size("vector") == (usual.n if usual else 0)).where(F.size("vector") > 0)


def choose_pivots(vectors: DataFrame, longest: float, count: int) -> Pivots:
    """Vectors of a bounded sample, each the farthest from those chosen before."""
    sample = vectors.orderBy(F.xxhash64(F.lit("pivots"), "id"), "id").limit(PIVOT_SAMPLE).toArrow()
    points = matrix(sample.column("vector")).astype(float)
    points = np.column_stack([points, np.sqrt(np.maximum(longest ** 2 - np.einsum("ij,ij->i", points, points), 0))])
    chosen, far = [0], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        far = np.minimum(far, np.einsum("ij,ij->i", points - points[chosen[-1]], points - points[chosen[-1]]))
        chosen.append(int(far.argmax()))
    return Pivots(points[chosen], longest)


def search_block(pivots: Pivots, ids: np.ndarray, points: np.ndarray, table: np.ndarray, query_id: int, query: np.ndarray,
                 to_pivots: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of a block for one query, and their scores; none below ``least``.

    ``points`` come from ``exact_numbers``; ``table`` has a row per pivot with the distances of all points.
    Rows are compared in the order of their bounds, until the next bound is below the k-th best score.
    """
    gap = np.zeros(len(points))
    for own, asked in zip(table, to_pivots):
        np.maximum(gap, np.abs(own - asked), out=gap)
    bound = pivots.most(float(query.astype(float) @ query.astype(float)), gap)
    bound[ids == query_id] = -np.inf
    waiting = np.flatnonzero(bound >= (least if least is not None else np.finfo(float).min))
    best, scores, step = np.empty(0, np.int64), np.empty(0, np.int64), 256
    while len(waiting):
        if len(waiting) > step:
            part = np.argpartition(-bound[waiting], step)
            now, waiting = waiting[part[:step]], waiting[part[step:]]
        else:
            now, waiting = waiting, waiting[:0]
        best, scores = np.append(best, now), np.append(scores, _products(points, now, query))
        order = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[order], scores[order]
        if len(best) == k:
            waiting = waiting[bound[waiting] >= scores[-1]]
        step *= 4
    return best, scores


def exact_numbers(points: np.ndarray, longest: float) -> np.ndarray:
    """Whole numbers in the fastest type in which inner products of vectors up to ``longest`` are exact."""
    return points.astype(np.float32 if longest ** 2 < 2 ** 23 else np.float64 if longest ** 2 < 2 ** 52 else np.int64)


def _products(points: np.ndarray, chosen: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of the ``chosen`` points; those of all points take less time than copying most of them."""
    query = query.astype(points.dtype)
    found = (points @ query)[chosen] if 2 * len(chosen) > len(points) else points[chosen] @ query
    return found.astype(np.int64)


def exact_neighbours(table: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                     scale: float = 64, pivot_count: int = 16, block_rows: int = 50_000, slice_queries: int = 100_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of ``table`` where ``queries`` (over ``id``) holds.

    Components are taken as whole numbers, floor(``scale`` * x), so scores are exact and ties are real. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, a row is not its own neighbour.
    ``whole_vectors`` tells which vectors take no part. Of equal vectors, the ``k`` + 1 with the smallest ids are
    searched, as no others can be among the nearest ``k``. Further columns are ignored.

    Every query is first compared with the block of its nearest pivot. Its k-th score there says which other
    blocks it has to visit. A task compares one block with ``slice_queries`` queries at most.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, id_col, vector_col, scale).checkpoint()
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = choose_pivots(vectors, float(np.sqrt(longest)), pivot_count)
    alike = Window.partitionBy(F.xxhash64("vector"), F.hash("vector")).orderBy("id")
    searched = vectors.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")

    def measured(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = pivots.distances(matrix(batch.column("vector")).astype(float), query)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(far.argmin(axis=1)), vector_lists(far)],
                                                 ["id", "vector", "cell", "far"])

        return run

    row = "id long, vector array<long>, cell long, far array<double>"
    pivot_table = searched.mapInArrow(measured(False), row).checkpoint()
    cells = {r["cell"]: r["count"] for r in pivot_table.groupBy("cell").count().collect()}
    parts = {cell: -(-count // block_rows) for cell, count in cells.items()}
    first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    dealt = F.lit(None).cast("long")
    for cell, count in parts.items():
        dealt = F.when(F.col("cell") == cell, first[cell] + F.pmod(F.xxhash64("id"), F.lit(count))).otherwise(dealt)
    placed = pivot_table.withColumn("block", dealt)
    count = len(pivots.points)
    edges = placed.groupBy("block").agg(*[f(F.col("far")[p]).alias(f"{name}{p}") for name, f in (("low", F.min), ("high", F.max)) for p in range(count)])
    rows = edges.orderBy("block").toPandas()
    blocks = rows["block"].to_numpy()
    low, high = (rows[[f"{name}{p}" for p in range(count)]].to_numpy() for name in ("low", "high"))
    asked = vectors.where(queries).mapInArrow(measured(True), row).select("id", "vector", "far").checkpoint()
    slices = max(1, -(-asked.count() // slice_queries))

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks each query has to visit: at first the one with the highest bound, later those that can beat ``least``."""
        for batch in batches:
            own, far = matrix(batch.column("vector")).astype(float), matrix(batch.column("far"))
            home, least, visits = batch.column("home").to_pylist(), batch.column("least").to_pylist(), []
            for i in range(len(batch)):
                gap = np.maximum(np.maximum(low - far[i], far[i] - high), 0).max(axis=1)
                bound = pivots.most(own[i] @ own[i], gap)
                if home[i] is None:
                    visits.append([int(blocks[bound.argmax()])])
                else:
                    visits.append(blocks[(blocks != home[i]) & (bound >= (least[i] if least[i] is not None else -np.inf))].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int64()))], [*batch.schema.names, "visits"])

    def compare(rows: pa.Table, visitors: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(visitors):
            ids, points, distances = rows.column("id").to_numpy(), matrix(rows.column("vector")), matrix(rows.column("far"))
            points, distances = exact_numbers(points, pivots.longest), np.ascontiguousarray(distances.T)
            asking, far, least = matrix(visitors.column("vector")), matrix(visitors.column("far")), visitors.column("least").to_pylist()
            for i, query_id in enumerate(visitors.column("id").to_pylist()):
                best, scores = search_block(pivots, ids, points, distances, query_id, asking[i], far[i], k, least[i])
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[best])
                found["score"].append(scores)
        return pa.table({name: pa.array(np.concatenate(parts) if parts else np.empty(0), pa.int64()) for name, parts in found.items()})

    visit = "id long, vector array<long>, far array<double>, home long, least long"
    copies = placed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def visited(askers: DataFrame) -> DataFrame:
        going = askers.mapInArrow(reachable, f"{visit}, visits array<long>")
        return going.select("id", "vector", "far", "least", F.explode("visits").alias("block"),
                            F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"))

    def scored(sent: DataFrame) -> DataFrame:
        return copies.groupBy("block", "slice").cogroup(sent.groupBy("block", "slice")).applyInArrow(
            compare, "query_id long, vec_id long, score long")

    nowhere = [F.lit(None).cast("long").alias(c) for c in ("home", "least")]
    homes = visited(asked.select("*", *nowhere))
    near = scored(homes).checkpoint()
    reached = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    again = homes.select("id", "vector", "far", F.col("block").alias("home")).join(reached, F.col("id") == F.col("query_id"), "left")
    rest = scored(visited(again.select("id", "vector", "far", "home", "least")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
