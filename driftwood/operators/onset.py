"""When a drift began: the day that best separates earlier from later records, per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators import drift as dr
from driftwood.sources.storage import materialize

#: Candidate days leave at least so many days of records on either side.
DAYS_BEFORE, DAYS_AFTER = 7, 7
#: Scores that differ by less are equal.
SAME_SCORE = 1e-7


def split_counts(values: DataFrame, first: int, last: int) -> DataFrame:
    """Counts of each value before (``n_b``) and from (``n_c``) every ``split`` day between ``first`` and ``last``.

    ``values`` has a row per value, with its ``day``. Values are counted once per day; running sums give the counts of all splits.
    """
    value = ["column", "kind", "vnum", "vstr"]
    daily = values.groupBy(*value, "day").agg(F.count("*").alias("n"))
    by_day = Window.partitionBy(*value).orderBy("day")
    before = F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy(*value))
    until = F.coalesce(F.lead("day").over(by_day), F.lit(last))
    later = F.struct((F.col("day") + 1).alias("lo"), until.alias("hi"), before.alias("n_b"))
    # No value is counted before its first day.
    start = F.struct(F.lit(first).alias("lo"), F.col("day").alias("hi"), F.lit(0).cast("long").alias("n_b"))
    spans = F.when(F.lag("day").over(by_day).isNull(), F.array(start, later)).otherwise(F.array(later))
    rows = daily.select(*value, total.alias("total"), spans.alias("spans")).select(*value, "total", F.inline("spans"))
    rows = rows.withColumn("lo", F.greatest("lo", F.lit(first))).withColumn("hi", F.least("hi", F.lit(last))).where("lo <= hi")
    return rows.select(F.explode(F.sequence("lo", "hi")).alias("split"), *value, "n_b", (F.col("total") - F.col("n_b")).alias("n_c"))


def drift_onset(records: DataFrame, numerical: list[str], categorical: list[str], work: str, time_col: str = "event_time") -> DataFrame:
    """``column, method, onset_day, score, n_before, n_after``: the UTC day with the greatest difference between the records
    before its midnight and all others.

    ``numerical`` columns are compared by the Kolmogorov-Smirnov statistic, ``categorical`` ones by the Jensen-Shannon distance.
    Equal scores go to the earliest day. A column without values on both sides of any candidate day has nulls.
    """
    spark = records.sparkSession
    day = F.floor(F.unix_micros(time_col) / 86_400_000_000).cast("int")
    roles = [(c, "numerical") for c in numerical] + [(c, "categorical") for c in categorical]
    methods = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.lit("ks" if kind == "numerical" else "jensen_shannon").alias("method"))
                                  for c, kind in roles])).alias("m")
    columns = spark.range(1).select(methods).select("m.*")
    ends = records.agg(F.min(day), F.max(day)).first()
    first, last = (0, -1) if ends[0] is None else (ends[0] + DAYS_BEFORE, ends[1] - DAYS_AFTER + 1)
    if first > last:
        nothing = {"onset_day": "date", "score": "double", "n_before": "long", "n_after": "long"}
        return columns.select("*", *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    values = dr.stacked_values(records.withColumn("contact_day", day), roles, 0, ["contact_day"]).withColumnRenamed("contact_day", "day")
    counts = materialize(spark, split_counts(values, first, last), work)
    in_order = F.col("column").isin(numerical)
    steps = dr.distribution_gaps(counts.where(in_order), ["split"]).groupBy("split", "column").agg(F.max("gap").alias("score"))
    scores = steps.unionByName(dr.jensen_shannon(counts.where(~in_order), ["split"]))
    sizes = counts.groupBy("split", "column").agg(F.sum("n_b").alias("n_before"), F.sum("n_c").alias("n_after"))
    scores = scores.join(sizes, ["split", "column"]).where("n_before > 0 and n_after > 0")
    best = scores.withColumn("best", F.max("score").over(Window.partitionBy("column"))).where(F.col("score") >= F.col("best") - SAME_SCORE)
    onset = best.groupBy("column").agg(F.min_by(F.struct("split", "score", "n_before", "n_after"), "split").alias("o"))
    onset = onset.select("column", F.date_from_unix_date("o.split").alias("onset_day"), "o.score", "o.n_before", "o.n_after")
    return columns.join(onset, "column", "left")
