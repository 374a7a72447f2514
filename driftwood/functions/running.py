"""Distributed running sums over ordered distinct values.

Curves (ROC, precision-recall), empirical distribution functions and exact quantiles all need a
running sum in value order. A window ordered over a whole column puts every row in one task.
Here the values of each group are cut into ranges at approximate quantiles, a window runs inside
each range in parallel, and the totals of the preceding ranges (a small table) are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Values per range: a group is cut into as many ranges as this takes, up to a limit.
VALUES_PER_RANGE = 100_000
MAX_RANGES = 1024
# Bounds are searched in two steps: every BLOCK-th one first, then those of one block.
BLOCK = 32
# percentile_approx accuracy: rank error about 1/ACCURACY of a group, small next to a range.
ACCURACY = 10_000


def _range_bounds(n_values: Column, quantiles: Column, per_range: int, most: int) -> Column:
    """Every ``step``-th of the quantiles, so that the ranges between them hold about ``per_range`` values."""
    ranges = F.greatest(F.lit(1), F.least(F.lit(most), F.ceil(n_values / F.lit(per_range))))
    step = F.floor(F.lit(most) / ranges).cast("int")
    return F.filter(quantiles, lambda q, i: (i + 1) % step == 0)


def _range_number(value: Column) -> Column:
    """How many of the sorted ``_bounds`` lie below ``value``; equal values get equal numbers."""
    whole = F.size(F.filter("_coarse", lambda b: b < value)) * F.lit(BLOCK)
    return whole + F.size(F.filter(F.slice("_bounds", whole + 1, F.lit(BLOCK)), lambda b: b < value))


def running_totals(
    df: DataFrame,
    groups: list[str],
    order: str,
    sums: list[str],
    descending: bool = False,
    values_per_range: int = VALUES_PER_RANGE,
    max_ranges: int = MAX_RANGES,
    with_next: bool = False,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of ``c``) per group in ``order`` order.

    ``order`` must be numeric and distinct within a group (aggregate value counts first).
    With ``with_next`` also adds ``next_<order>`` and ``next_<c>``: the following row's order
    value and sums within the group (null on the last row).
    """
    key = F.col(order) if not descending else -F.col(order)
    d = df.withColumn("_o", key.cast("double"))
    probs = [i / max_ranges for i in range(1, max_ranges)]
    bounds = d.groupBy(*groups).agg(F.count("_o").alias("_n"), F.percentile_approx("_o", probs, ACCURACY).alias("_q"))
    bounds = bounds.select(*groups, _range_bounds(F.col("_n"), F.col("_q"), values_per_range, max_ranges).alias("_bounds"))
    bounds = bounds.withColumn("_coarse", F.filter("_bounds", lambda b, i: (i + 1) % BLOCK == 0))
    d = d.join(F.broadcast(bounds), groups, "left") if groups else d.crossJoin(F.broadcast(bounds))
    d = d.withColumn("_r", _range_number(F.col("_o"))).drop("_bounds", "_coarse")
    keys = groups + ["_r"]
    totals = d.groupBy(*keys).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sums],
        F.min_by(F.struct(F.col("_o"), *[F.col(c) for c in sums]), F.col("_o")).alias("_first"),
    )
    wprev = Window.partitionBy(*groups).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    wnext = Window.partitionBy(*groups).orderBy("_r")
    cols = [F.coalesce(F.sum(f"_t_{c}").over(wprev), F.lit(0)).alias(f"_off_{c}") for c in sums]
    if with_next:
        cols.append(F.lead("_first").over(wnext).alias("_nextfirst"))
    offsets = totals.select(*keys, *cols)
    d = d.join(F.broadcast(offsets), keys, "left")
    win = Window.partitionBy(*keys).orderBy("_o")
    run = win.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sums:
        d = d.withColumn(f"cum_{c}", F.sum(c).over(run) + F.col(f"_off_{c}"))
    if with_next:
        nxt_o = F.coalesce(F.lead("_o").over(win), F.col("_nextfirst._o"))
        d = d.withColumn(f"next_{order}", -nxt_o if descending else nxt_o)
        for c in sums:
            d = d.withColumn(f"next_{c}", F.coalesce(F.lead(c).over(win), F.col(f"_nextfirst.{c}")))
        d = d.drop("_nextfirst")
    return d.drop("_o", "_r", *[f"_off_{c}" for c in sums])
