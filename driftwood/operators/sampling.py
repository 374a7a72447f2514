"""Exact, reproducible samples and splits.

Sizes are exact (``sampleBy`` and ``randomSplit`` are not), and which rows are chosen depends only
on the seed and each row's key, never on partitioning, so a retried task or a rerun picks the
same rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.random import keyed_uniform, pick_flags, positions


def exact_count(n: int, share: float) -> int:
    """``ceil(share * n)`` in exact decimal arithmetic (no float round-up of ``0.2 * 15``)."""
    return math.ceil(Fraction(str(share)) * n)


def largest_remainder(total: int, sizes: dict) -> dict:
    """Share ``total`` among classes in proportion to ``sizes``; leftover units go to the largest
    remainders, ties to the smaller class label."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    base = {k: (total * v) // n for k, v in sizes.items()}
    rem = {k: (total * v) % n for k, v in sizes.items()}
    left = total - sum(base.values())
    for k in sorted(sizes, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train'/'test'): ``ceil(test_size n)`` test rows, training quotas per class by
    largest remainder, rows within a class chosen uniformly by keyed random numbers."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        raise ValueError("cannot split an empty table")
    if any(v < 2 for v in sizes.values()):
        raise ValueError("a class with a single row cannot be stratified")
    n = sum(sizes.values())
    n_train = n - exact_count(n, test_size)
    quota = largest_remainder(n_train, sizes)
    qmap = F.create_map(*[x for k, v in quota.items() for x in (F.lit(k), F.lit(v))])
    d = pick_flags(df, df, F.element_at(qmap, F.col(label)), keyed_uniform(seed, "split", key), key, rows=n,
                   out="_train", groups=[label])
    return d.withColumn("split", F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test"))).drop("_train")


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ``ceil(test_size n)`` uniformly chosen test rows."""
    n = df.count()
    d = pick_flags(df, df, exact_count(n, test_size), keyed_uniform(seed, "split", key), key, rows=n, out="_test")
    return d.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))).drop("_test")


def stratified_kfold(df: DataFrame, label: str, key: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Adds ``fold`` in 0..k-1: rows ordered by class, then a keyed random number, are dealt out
    round-robin, so fold sizes differ by at most one within each class and overall."""
    d = df.withColumn("_u", keyed_uniform(seed, "fold", key))
    d = positions(d, "_u", key, [label], out="_pos")
    sizes = d.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    w = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(label, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    d = d.join(F.broadcast(offs), label)
    return d.withColumn("fold", ((F.col("_off") + F.col("_pos")) % k).cast("int")).drop("_u", "_pos", "_off")


def sample_exact(df: DataFrame, size: int, key: str, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Exactly ``min(size, n)`` rows without replacement, each row equally likely."""
    d = pick_flags(df, df, size, keyed_uniform(seed, salt, key), key, out="_in")
    return d.where("_in").drop("_in")
