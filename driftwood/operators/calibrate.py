"""Probabilities from scores: the non-decreasing function of the score that fits known outcomes best.

Neighbouring scores whose outcomes fall while the score rises are pooled until none do. Pools of a range of scores
stay together in the pools of all scores, so ranges are pooled in parallel first. What is left of them is
small: n rows have at most about n ** (2/3) different shares in rising order. That is pooled in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.sources.storage import materialize


def pooled(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The first row of each row's pool. Shares are compared as whole numbers, so equal ones are pooled for certain."""
    starts, sizes, hits = [], [], []
    for i, (n, p) in enumerate(zip(counts.tolist(), positives.tolist())):
        start = i
        while starts and hits[-1] * n >= p * sizes[-1]:
            start, n, p = starts.pop(), n + sizes.pop(), p + hits.pop()
        starts.append(start)
        sizes.append(n)
        hits.append(p)
    return np.repeat(np.array(starts, np.int64), np.diff([*starts, len(counts)]))


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``pool``, the lowest score of each row's pool, to a partition that is sorted by score."""
    rows = [b for b in batches if len(b)]
    if rows:
        table = pa.Table.from_batches(rows).combine_chunks()
        first = pooled(*(table.column(c).to_numpy() for c in ("n", "positives")))
        yield from table.append_column("pool", table.column("score").take(pa.array(first))).to_batches()


def isotonic_calibration(scored: DataFrame, work: str) -> DataFrame:
    """``score, n, positives, calibrated`` for each distinct ``score`` of rows with a 0/1 ``label``.

    ``calibrated`` never falls as the score rises and has the least squared error of all such functions. Rows with a null score
    or label are left out. Intermediate tables are written under ``work``.
    """
    known = scored.where(F.col("score").isNotNull() & F.col("label").isNotNull())
    counts = known.groupBy(F.col("score").cast("double").alias("score")).agg(
        F.count("*").alias("n"), F.sum(F.col("label").cast("long")).alias("positives"))
    spark, row = scored.sparkSession, "score double, n long, positives long, pool double"
    counts = materialize(spark, counts, f"{work}/scores")
    ranges = counts.repartitionByRange("score").sortWithinPartitions("score")
    ranges = materialize(spark, ranges.mapInArrow(_pool_partition, row), f"{work}/ranges")
    pools = ranges.groupBy("pool").agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"))
    joined = pools.select(F.col("pool").alias("score"), "n", "positives").repartition(1).sortWithinPartitions("score").mapInArrow(_pool_partition, row)
    joined = materialize(spark, joined, f"{work}/pools")
    shares = joined.groupBy("pool").agg((F.sum("positives") / F.sum("n")).alias("calibrated"))
    known = joined.select(F.col("score").alias("_range"), "pool").join(shares, "pool").select("_range", "calibrated")
    return ranges.join(known, F.col("pool") == F.col("_range")).select("score", "n", "positives", "calibrated")
