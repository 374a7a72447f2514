"""Keyed randomness that does not depend on partitioning.

``rand(seed)`` depends on how rows are laid out across partitions, so a rerun after a lost
executor or a different file split would pick other rows. Here every random number is a
hash of ``seed:salt:key``: the same row always gets the same number, on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Uniform number in (0, 1) from the first 13 hex digits of ``md5("seed:salt:key")``."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"),
                                        F.lit("\u0000")) for k in keys])
    text = F.concat(F.lit(f"{seed}:{salt}:"), key)
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_52)


def keyed_normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """Standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, salt + "#n1", *keys)
    u2 = keyed_uniform(seed, salt + "#n2", *keys)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


# Rows ranked together in one task at most (about): bucket counts grow with the table.
BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 1024
# Without a row count: enough buckets for a trillion rows at a few million rows per bucket,
# while the bucket table stays a few hundred thousand rows per group.
MAX_BUCKETS = 1 << 18


def bucket_count(rows: int | None) -> int:
    """Buckets so that one bucket holds about ``BUCKET_ROWS`` rows (at least ``MIN_BUCKETS``)."""
    if rows is None:
        return MAX_BUCKETS
    return min(MAX_BUCKETS, max(MIN_BUCKETS, -(-int(rows) // BUCKET_ROWS)))


def positions(df: DataFrame, u: str, tie: str, groups: list[str] | None = None, n_buckets: int | None = None,
              out: str = "_position", rows: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``(u, tie)`` order.

    Rows are cut into ``n_buckets`` ranges of ``u``; bucket sizes (a small table) give each
    bucket's offset, and rows are ranked only within their bucket, so no task holds a whole group.
    """
    groups = groups or []
    n_buckets = n_buckets or bucket_count(rows)
    b = F.least(F.floor(F.col(u) * n_buckets), F.lit(n_buckets - 1)).cast("int")
    d = df.withColumn("_bucket", b)
    keys = groups + ["_bucket"]
    sizes = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bsize"))
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_bsize").over(w), F.lit(0)).alias("_before"))
    d = d.join(F.broadcast(offsets), keys, "left")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(u), F.col(tie)))
    return d.withColumn(out, F.col("_before") + rank - 1).drop("_bucket", "_before")


def pick_flags(df: DataFrame, keys_from: DataFrame, k, u: Column, key: str, rows: int | None = None,
               out: str = "_picked", groups: list[str] | None = None) -> DataFrame:
    """Add ``out``: true on exactly ``k`` rows per group, those with the smallest ``(u, key)``.

    ``k`` is an int or a column over the group columns (a quota per group). The choice is planned
    on ``keys_from`` (the same rows; only key and group columns are read): bucket sizes give each
    bucket's state (all in, all out, or holding the boundary), and only the boundary bucket is
    ranked. ``df`` then gets its flags through two broadcast joins (bucket states and the picked
    keys of boundary buckets), so chained picks never re-plan earlier ones and no task ranks more
    than one bucket.
    """
    groups = groups or []
    quota = F.lit(k) if isinstance(k, int) else k
    n_buckets = bucket_count(rows)
    bucket = F.least(F.floor(u * n_buckets), F.lit(n_buckets - 1)).cast("int")
    keys = keys_from.select(F.col(key), *groups, u.alias("_u"), bucket.alias("_bucket"))
    sizes = keys.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bsize"))
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    state = sizes.withColumn("_before", F.coalesce(F.sum("_bsize").over(w), F.lit(0))) \
        .withColumn("_q", quota.cast("long")).select(
            *groups, "_bucket", "_before", "_q",
            F.when(F.col("_before") + F.col("_bsize") <= F.col("_q"), F.lit("in"))
            .when(F.col("_before") >= F.col("_q"), F.lit("out")).otherwise(F.lit("edge")).alias("_state"))
    edge = keys.join(F.broadcast(state.where(F.col("_state") == "edge")), [*groups, "_bucket"])
    rank = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(F.col("_u"), F.col(key)))
    edge_hits = edge.withColumn("_rank", rank).where(F.col("_before") + F.col("_rank") <= F.col("_q")) \
        .select(key, F.lit(True).alias("_edge_hit"))
    d = df.withColumn("_bucket", bucket).join(F.broadcast(state.select(*groups, "_bucket", "_state")),
                                              [*groups, "_bucket"], "left")
    d = d.join(F.broadcast(edge_hits), key, "left")
    flag = (F.col("_state") == "in") | ((F.col("_state") == "edge") & F.coalesce(F.col("_edge_hit"), F.lit(False)))
    return d.withColumn(out, F.coalesce(flag, F.lit(False))).drop("_bucket", "_state", "_edge_hit")
