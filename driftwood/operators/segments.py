"""Groups of rows for which a classifier is less accurate than overall."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators.model import as_category
from driftwood.sources.storage import materialize

#: Accuracies that differ by less are equal.
EQUAL = 1e-12


def weak_segments(scored: DataFrame, columns: list[str], work: str, least_percent: int = 1, least_gap: float = 0.05) -> DataFrame:
    """Segments whose accuracy lies more than ``least_gap`` below that of all rows.

    ``scored`` holds ``label``, ``prediction`` and the ``columns``. A segment is all rows with one value, or with values in
    two columns, and has at least ``least_percent`` of the rows. A pair of values counts only if it is also less accurate
    than either value alone. A missing prediction is wrong; a missing value is the value ``'missing'``.

    Every row is counted in each of its segments before the shuffle. What is large enough to stay is few: at most
    ``100 / least_percent`` segments for each column or pair of columns, whatever the size of the table.
    """
    total = scored.agg(F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hits")).first()
    if not total["n"]:
        total = {"n": 1, "hits": 0}

    def segment(first: str, second: str | None = None):
        return F.struct(F.lit(first).alias("column_1"), as_category(scored, first).alias("value_1"),
                        F.lit(second).cast("string").alias("column_2"),
                        (as_category(scored, second) if second else F.lit(None).cast("string")).alias("value_2"))

    segments = [segment(c) for c in columns] + [segment(a, b) for a, b in combinations(columns, 2)]
    keys = ["column_1", "value_1", "column_2", "value_2"]
    counts = scored.select((F.col("prediction") == F.col("label")).alias("hit"), F.inline(F.array(*segments))) \
        .groupBy(*keys).agg(F.count("*").alias("n"), F.count_if("hit").alias("hits")) \
        .where(F.col("n") * 100 >= least_percent * total["n"]) \
        .select(*keys, "n", (F.col("hits") / F.col("n")).alias("accuracy"))
    counts = materialize(scored.sparkSession, counts, work)

    single = counts.where("column_2 IS NULL")
    found = counts
    for i in (1, 2):
        alone = single.select(F.col("column_1").alias(f"column_{i}"), F.col("value_1").alias(f"value_{i}"), F.col("accuracy").alias(f"alone_{i}"))
        found = found.join(F.broadcast(alone), [f"column_{i}", f"value_{i}"], "left")
    gap = F.lit(total["hits"] / total["n"]) - F.col("accuracy")
    worse = F.least("alone_1", "alone_2") - F.col("accuracy") >= EQUAL
    return found.where((gap - least_gap >= EQUAL) & (F.col("column_2").isNull() | worse)).select(
        *keys, "n", "accuracy", gap.alias("accuracy_gap"))
