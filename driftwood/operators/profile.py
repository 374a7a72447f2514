"""Profiling aggregates: summaries, moments, quantiles, frequencies, box plots, histograms, densities.

Every operator returns the numbers behind a chart as a long-format table. Multi-column operators
first stack the columns into ``(column, value)`` rows, so one aggregation (with map-side partial
aggregation) serves all columns instead of one job per column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.quantiles import exact_quantiles, quantiles_from_counts, value_counts
from driftwood.functions.stats import kurtosis_corrected, skewness_corrected

def _total(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(0)
    return F.aggregate(F.array(*[c.cast("long") for c in cols]), F.lit(0).cast("long"), lambda a, x: a + x)


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def stack_columns(df: DataFrame, columns: list[str], value_type: str = "double", keep: list[str] | None = None,
                  name: str = "column", value: str = "value") -> DataFrame:
    """Stack ``columns`` into ``(keep..., name, value)`` rows, one per input row and column."""
    keep = keep or []
    items = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value)) for c in columns])
    return df.select(*keep, F.explode(items).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: rows, columns, names, missing cells and columns per type class."""
    integer = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    n_int = sum(isinstance(f.dataType, integer) for f in df.schema.fields)
    n_str = sum(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    missing = _total([F.count_if(F.col(c).isNull()) for c in df.columns])
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        missing.cast("long").alias("missing_cells"),
        F.lit(n_int).cast("int").alias("n_integer_columns"),
        F.lit(n_str).cast("int").alias("n_string_columns"),
        F.lit(len(df.columns) - n_int - n_str).cast("int").alias("n_other_columns"),
    )


def _moments(long: DataFrame, groups: list[str]) -> DataFrame:
    n = F.count("value")
    g1 = F.skewness("value")
    g2 = F.kurtosis("value")
    agg = long.where(F.col("value").isNotNull()).groupBy(*groups).agg(
        n.alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.stddev_pop("value").alias("_sdp"), g1.alias("_g1"), g2.alias("_g2"),
    )
    nn = F.col("count").cast("double")
    const = F.col("_sdp") == 0
    skew = F.when(F.col("count") < 3, F.lit(None)).when(const, F.lit(0.0)).otherwise(
        skewness_corrected(F.col("_g1"), nn))
    kurt = F.when(F.col("count") < 4, F.lit(None)).when(const, F.lit(0.0)).otherwise(
        kurtosis_corrected(F.col("_g2"), nn))
    return agg.withColumn("skewness", skew.cast("double")).withColumn("kurtosis", kurt.cast("double")) \
        .drop("_sdp", "_g1", "_g2")


def describe_numeric(df: DataFrame, columns: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """Per column: count, mean, std, min, quartiles, max, corrected skewness and kurtosis.

    Quartiles interpolate linearly between order statistics. With ``approx_accuracy`` they come
    from ``percentile_approx`` (rank error about ``1/accuracy`` of the count) instead of the exact
    count-based method.
    """
    long = stack_columns(df, columns)
    mom = _moments(long, ["column"])
    if approx_accuracy:
        q = long.where(F.col("value").isNotNull()).groupBy("column").agg(
            F.percentile_approx("value", list(QUARTILES.values()), approx_accuracy).alias("_q"))
        q = q.select("column", *[F.col("_q")[i].cast("double").alias(k) for i, k in enumerate(QUARTILES)])
    else:
        q = exact_quantiles(long, ["column"], "value", QUARTILES).drop("n")
    out = mom.join(q, "column", "left")
    return out.select("column", F.col("count").cast("long"), "mean", "std", F.col("min").cast("double"),
                      "q25", "q50", "q75", F.col("max").cast("double"), "skewness", "kurtosis")


def value_distribution(df: DataFrame, group: str, value: str) -> DataFrame:
    """Count and share of each non-null ``value`` within each ``group``."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(group)
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def top_categories(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column (ties to the smaller value) as % of all rows."""
    long = stack_columns(df, columns, "string")
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.crossJoin(F.broadcast(total)).select(
        "column", "rank", "value", "count", (F.lit(100.0) * F.col("count") / F.col("_rows")).alias("pct"))


def crosstab_row_pct(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts of every observed ``(a, b)`` pair, zero for absent pairs, as row percentages."""
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))
    # Every observed a meets the whole observed b vocabulary (one broadcast row of distinct values).
    vocab = counts.agg(F.collect_set(b).alias("_bv"))
    grid = counts.select(a).distinct().crossJoin(F.broadcast(vocab)).select(a, F.explode("_bv").alias(b))
    long = grid.join(counts, [a, b], "left").select(a, b, F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    w = Window.partitionBy(a)
    return long.withColumn("row_pct", F.lit(100.0) * F.col("count") / F.sum("count").over(w))


def box_stats_from_long(long: DataFrame, groups: list[str]) -> DataFrame:
    """Box-plot statistics of ``value`` per group from ``(groups..., value)`` rows."""
    counts = value_counts(long, groups, "value")
    q = quantiles_from_counts(counts, groups, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    fences = q.select(*groups, "_lo", "_hi")
    v = F.col("value").cast("double")
    wh = counts.join(F.broadcast(fences), groups).groupBy(*groups).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("cnt")).otherwise(0)).cast("long")
        .alias("n_outliers"),
    )
    out = q.join(wh, groups)
    return out.select(*groups, F.col("n").cast("long"), "q1", "median", "q3", "iqr", "lower_whisker",
                      "upper_whisker", "n_outliers")


def box_stats(df: DataFrame, features: list[str], cls: str) -> DataFrame:
    """Box-plot statistics per feature and class; rows with null class are left out."""
    long = stack_columns(df.where(F.col(cls).isNotNull()), features, keep=[cls], name="feature")
    return box_stats_from_long(long, ["feature", cls])


def _hist_index(x: Column, lo: Column, step: Column, bins: Column, edge) -> Column:
    raw = F.least(F.floor((x - lo) / step), bins - 1).cast("int")
    raw = F.when(step == 0, F.lit(0)).otherwise(raw)
    raw = F.when(x < edge(raw), raw - 1).otherwise(raw)
    return F.when((x >= edge(raw + 1)) & (raw != bins - 1), raw + 1).otherwise(raw)


def histogram_by_class(df: DataFrame, features: list[str], cls: str) -> DataFrame:
    """Counts per class on shared equal-width bins; width the smaller of Sturges and
    Freedman-Diaconis (Sturges when the IQR is 0), last bin closed, empty bins as zero."""
    rows = df.where(F.col(cls).isNotNull())
    long = stack_columns(rows, features, keep=[cls], name="feature").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", cls, "value").agg(F.count(F.lit(1)).alias("cnt"))
    pooled = counts.groupBy("feature", "value").agg(F.sum("cnt").alias("cnt"))
    q = quantiles_from_counts(pooled, ["feature"], "value", {"q1": 0.25, "q3": 0.75})
    rng = pooled.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    classes = rows.agg(F.sort_array(F.collect_set(cls)).alias("_classes"))
    st = q.join(rng, "feature").crossJoin(F.broadcast(classes))
    r = F.col("hi") - F.col("lo")
    n = F.col("n").cast("double")
    sturges = r / (F.log2(n) + 1)
    iqr = F.col("q3") - F.col("q1")
    fd = 2 * iqr * F.pow(n, -1.0 / 3)
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(r > 0, F.greatest(F.ceil(r / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    st = st.withColumn("bins", bins).withColumn("step", r / F.col("bins"))
    st = st.select("feature", "lo", "hi", "bins", "step", "_classes")

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("bins"), F.col("hi")).otherwise(F.col("lo") + i * F.col("step"))

    x = F.col("value").cast("double")
    binned = counts.join(F.broadcast(st.drop("_classes")), "feature").withColumn(
        "bin", _hist_index(x, F.col("lo"), F.col("step"), F.col("bins"), edge))
    filled = binned.groupBy("feature", "bin", cls).agg(F.sum("cnt").alias("count"))
    grid = st.select("feature", "lo", "hi", "bins", "step",
                     F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"), "_classes")
    grid = grid.select("*", F.explode("_classes").alias(cls)).drop("_classes")
    out = grid.join(filled, ["feature", "bin", cls], "left")
    return out.select(
        "feature", F.col("bin").cast("int"), edge(F.col("bin")).cast("double").alias("bin_start"),
        edge(F.col("bin") + 1).cast("double").alias("bin_end"), cls,
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def kde_by_class(df: DataFrame, features: list[str], cls: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per feature and class on a shared grid of ``points`` points.

    Bandwidth is ``s n^(-1/5)``; the sum runs over distinct values weighted by their counts.
    """
    rows = df.where(F.col(cls).isNotNull())
    long = stack_columns(rows, features, keep=[cls], name="feature").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", cls, "value").agg(F.count(F.lit(1)).alias("cnt"))
    rng = counts.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    grid = rng.select("feature", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "lo", "hi")
    grid = grid.select("feature", F.col("point").cast("int"),
                       (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"))
    bw = long.groupBy("feature", cls).agg(F.count("value").alias("n"), F.stddev_samp("value").alias("s"))
    bw = bw.withColumn("h", F.when(F.col("s") > 0, F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    # The grid is features x points rows; every distinct value meets each grid point of its feature.
    terms = counts.join(F.broadcast(grid), "feature").join(F.broadcast(bw), ["feature", cls])
    z = (F.col("x") - F.col("value")) / F.col("h")
    dens = terms.groupBy("feature", cls, "point", "x").agg(
        F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("_s"), F.first("n").alias("n"), F.first("h").alias("h"))
    dens = dens.withColumn("density", F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
    return dens.select("feature", cls, "point", "x", F.col("density").cast("double"))


def violin_by_class(df: DataFrame, features: list[str], cls: str, points: int = 100, reach: float = 2.0) -> DataFrame:
    """Gaussian kernel density per feature and class on ``points`` points of its own, which reach ``reach`` bandwidths past its
    values. Equal values give one point without a density, a class without values gives none."""
    rows = df.where(F.col(cls).isNotNull())
    long = stack_columns(rows, features, keep=[cls], name="feature").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", cls, "value").agg(F.count("*").alias("cnt"))
    spread = long.groupBy("feature", cls).agg(
        F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"), F.stddev_samp("value").alias("s"))
    spread = spread.withColumn("h", F.when(F.col("hi") > F.col("lo"), F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    past = F.coalesce(reach * F.col("h"), F.lit(0.0))
    point = F.explode(F.sequence(F.lit(0), F.when(F.col("h").isNull(), 0).otherwise(points - 1))).alias("point")
    start, width = F.col("lo") - past, F.col("hi") - F.col("lo") + 2 * past
    grid = spread.select("feature", cls, "n", "h", point, start.alias("start"), width.alias("width"))
    grid = grid.withColumn("x", (F.col("start") + F.col("point") * F.col("width") / (points - 1)).cast("double"))
    # The grid has at most features x classes x points rows.
    terms = counts.join(F.broadcast(grid), ["feature", cls])
    z = (F.col("x") - F.col("value")) / F.col("h")
    total = terms.groupBy("feature", cls, "point", "x", "n", "h").agg(F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("total"))
    density = F.col("total") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return total.select("feature", cls, "point", "x", density.alias("density"))


def _partition_candidates(k: int):
    """Per partition: at most ``k`` values with counts that are too small by ``rows/(k+1)`` at most.

    Whenever more than ``k`` values are held, all lose the count of the ``k+1``-th. Each time that takes as much from ``k+1``
    values or more, so it cannot add up to more than ``rows/(k+1)``, and a batch costs the same however many came before it.
    """
    import pandas as pd

    def run(batches):
        counts = None
        for pdf in batches:
            vc = pdf["v"].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > k:
                counts = counts - counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > 0]
        if counts is not None and len(counts):
            yield pd.DataFrame({"v": counts.index.astype(object), "c": counts.to_numpy().astype("int64")})

    return run


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Values of ``column`` (as text) holding more than ``share`` of the rows, with exact counts.

    Pass one keeps, per partition, at most ``k`` values with their least counts; summed over
    partitions this undercounts any value by at most ``rows/(k+1)``, so every value above ``share``
    survives as a candidate among a bounded set. Pass two counts the candidates exactly against a
    broadcast of that bounded set. No shuffle ever carries the full set of distinct values.
    """
    v = df.select(F.col(column).cast("string").alias("v"))
    cand = v.mapInPandas(_partition_candidates(k), "v string, c long")
    est = cand.groupBy("v").agg(F.sum("c").alias("c"))
    total = v.count()
    slack = total / (k + 1)
    keep = est.where(F.col("c") >= F.lit(share * total - slack)).select("v")
    exact = v.join(F.broadcast(keep), v["v"].eqNullSafe(keep["v"]), "left_semi").groupBy("v") \
        .agg(F.count(F.lit(1)).alias("est_count"))
    return exact.where(F.col("est_count") > F.lit(share * total)).select(
        F.lit(column).alias("column"), F.col("v").alias("value"), "est_count")
