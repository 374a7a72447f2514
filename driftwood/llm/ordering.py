"""Row numbers and running totals in groups of any size.

A window over a group puts all its rows in one task. Here rows are dealt by range, so a group that holds much of
the table lies in many tasks, and only the edges between the tasks are put together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM = (F.sum, lambda a, b: a + b)
XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def _run_positions(group: str):
    """Number the rows of a sorted partition within their group; ``_first`` marks the partition's first group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen, first = None, 0, True
        for batch in batches:
            if not len(batch):
                continue
            values = pa.concat_arrays([last if last is not None else batch.column(group)[:1], batch.column(group)])
            a, b = values[:-1], values[1:]
            # not_equal is null where either value is; then only one null of the two makes a new group.
            new = pc.fill_null(pc.not_equal(a, b), pc.not_equal(pc.is_null(a), pc.is_null(b))).to_numpy(zero_copy_only=False)
            rows = np.arange(len(batch))
            start = np.maximum.accumulate(np.where(new, rows, -1))
            number = np.where(start < 0, rows + seen, rows - start)
            firsts = (start < 0) & first
            last, seen, first = values[-1:], int(number[-1]) + 1, bool(firsts[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number), pa.array(firsts)], [*batch.schema.names, "_number", "_first"])

    return run


def numbered(table: DataFrame, group: str, order: list[str], keep: list[str], number: str = "position") -> DataFrame:
    """``group`` and the ``keep`` columns of every row, with its position (from 0) in its group by ``order``.

    Nulls come first, and a null group is a group. Rows that are equal in ``order`` follow each other in any order.
    ``table`` is read twice, once to find the ranges. Only the first and last group of each task go to the driver.
    """
    kept = [group, *(c for c in keep if c != group)]
    ranged = table.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    columns = ranged.select(*kept, F.spark_partition_id().alias("_part"))
    schema = columns.select("*", F.lit(0).cast("long").alias("_number"), F.lit(True).alias("_first")).schema
    rows = columns.mapInArrow(_run_positions(group), schema).checkpoint()
    edge = rows.groupBy("_part").agg(
        F.min_by(F.struct(group), F.struct(~F.col("_first"), "_number")).alias("head"),
        F.max_by(F.struct(group, "_number", "_first"), F.struct(F.struct(group), "_number")).alias("tail"))
    before, last, carried = [], None, 0
    for part, head, tail in edge.orderBy("_part").collect():
        offset = carried if last is not None and last == head[0:1] else 0
        before.append((part, offset))
        last, carried = tail[0:1], tail["_number"] + 1 + (offset if tail["_first"] else 0)
    if not any(offset for _, offset in before):
        return rows.select(*kept, F.col("_number").alias(number))
    offsets = table.sparkSession.createDataFrame(before, "_part int, _offset long")
    position = F.col("_number") + F.when(F.col("_first"), F.col("_offset")).otherwise(0)
    return rows.join(F.broadcast(offsets), "_part").select(*kept, position.alias(number))


def running(table: DataFrame, group: str, position: str, columns: dict[str, tuple[str, tuple[Callable, Callable]]],
            descending: bool = False, segment: int = 10_000) -> DataFrame:
    """Add running totals, the row itself included: ``{name: (column, SUM or XOR)}``, in order of ``position``.

    Positions are whole numbers, each once in its group. Windows see ``segment`` positions at most;
    what the segments before have in total is added to each row.
    """
    def ordered(column: str) -> Column:
        return F.desc(column) if descending else F.asc(column)

    cut = table.withColumn("_segment", F.floor(F.col(position) / segment))
    totals = cut.groupBy(group, "_segment").agg(*[how[0](c).alias(f"_all_{name}") for name, (c, how) in columns.items()])
    earlier = Window.partitionBy(group).orderBy(ordered("_segment")).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, "_segment", *[how[0](f"_all_{name}").over(earlier).alias(f"_all_{name}") for name, (_, how) in columns.items()])
    before = before.where(" or ".join(f"_all_{name} is not null" for name in columns))
    within = Window.partitionBy(group, "_segment").orderBy(ordered(position)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = cut.select("*", *[how[0](c).over(within).alias(f"_own_{name}") for name, (c, how) in columns.items()])
    joined = summed.join(before, [group, "_segment"], "left")
    return joined.select(*[F.col(c) for c in table.columns], *[
        how[1](F.col(f"_own_{name}"), F.coalesce(f"_all_{name}", F.lit(0))).alias(name) for name, (_, how) in columns.items()])
