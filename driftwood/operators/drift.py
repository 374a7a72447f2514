"""Drift statistics and data quality between a baseline and a current table.

Both tables are tagged with a side, unioned, stacked into ``(column, value)`` rows and counted
once into ``(column, value, n_b, n_c)``. Every statistic is an aggregate over that count table;
Wasserstein and Kolmogorov-Smirnov need distribution functions, taken as distributed running sums
in value order. p-values are computed by a pandas UDF over one row per column.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.quantiles import quantiles_from_counts
from driftwood.functions.running import MAX_RANGES, running_totals
from driftwood.functions.stats import chi2_p_udf, ks_p_udf, normal_p_udf
from driftwood.schema import MISSING

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Distance thresholds for large baselines and p-value thresholds for small ones.
DISTANCE_THRESHOLD = 0.1
P_VALUE_THRESHOLD = 0.05
SMALL_BASELINE_ROWS = 1000
MANY_VALUES = 5


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NUMERIC_TYPES)


def stacked_values(df: DataFrame, roles: list[tuple[str, str]], side: int,
                   keep: list[str] | None = None) -> DataFrame:
    """``(keep..., column, kind, vnum, vstr, side)`` per row and column with drift null rules
    applied: a null in a text column becomes ``'missing'``; other nulls are dropped."""
    keep = keep or []
    items = []
    for c, kind in roles:
        if _is_numeric(df, c):
            vnum, vstr = F.col(c).cast("double"), F.lit(None).cast("string")
        else:
            vnum, vstr = F.lit(None).cast("double"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING))
        items.append(F.struct(F.lit(c).alias("column"), F.lit(kind).alias("kind"),
                              vnum.alias("vnum"), vstr.alias("vstr")))
    s = df.select(*keep, F.explode(F.array(*items)).alias("kv")).select(*keep, "kv.*")
    return s.where(F.col("vnum").isNotNull() | F.col("vstr").isNotNull()).withColumn("side", F.lit(side))


def value_table(baseline: DataFrame, current: DataFrame, roles: list[tuple[str, str]]) -> DataFrame:
    """``(column, kind, vnum, vstr, n_b, n_c)``: value counts of both sides in one aggregate."""
    both = stacked_values(baseline, roles, 0).unionByName(stacked_values(current, roles, 1))
    return both.groupBy("column", "kind", "vnum", "vstr").agg(
        F.count_if(F.col("side") == 0).alias("n_b"), F.count_if(F.col("side") == 1).alias("n_c"))


def column_totals(vt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per column: ``tot_b``, ``tot_c`` and ``d`` (distinct values over both sides)."""
    return vt.groupBy(*(keys or []), "column", "kind").agg(
        F.sum("n_b").alias("tot_b"), F.sum("n_c").alias("tot_c"), F.count(F.lit(1)).alias("d"))


def _with_totals(vt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    tot = column_totals(vt, keys)
    return vt.join(tot if keys else F.broadcast(tot), [*(keys or []), "column", "kind"])


def jensen_shannon(vt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(column, score)``: Jensen-Shannon distance of value shares, natural log."""
    k = keys or []
    t = _with_totals(vt, keys)
    # A side without values has no shares, and the score is then null.
    p = F.try_divide("n_b", "tot_b")
    q = F.try_divide("n_c", "tot_c")
    m = (p + q) / 2

    def kl(a: Column) -> Column:
        return F.when(a > 0, a * F.ln(a / m)).when(m.isNotNull(), 0.0)

    agg = t.groupBy(*k, "column").agg(F.sum(kl(p)).alias("_kp"), F.sum(kl(q)).alias("_kq"))
    mean = (F.col("_kp") + F.col("_kq")) / 2
    score = F.when(mean > 0, F.sqrt(mean)).when(mean.isNotNull(), 0.0)
    return agg.select(*k, "column", score.alias("score"))


def chi_square(vt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(column, d, statistic, p_value)``: goodness of fit of current counts to baseline shares."""
    k = keys or []
    t = _with_totals(vt, keys)
    e = F.when(F.col("tot_c") > 0, F.try_divide("n_b", "tot_b") * F.col("tot_c"))
    agg = t.groupBy(*k, "column").agg(
        F.first("d").alias("d"),
        F.sum(F.when(F.col("n_b") > 0, (F.col("n_c") - e) * (F.col("n_c") - e) / e)).alias("_s"),
        F.count_if((F.col("n_b") == 0) & (F.col("n_c") > 0)).alias("_unseen"),
        F.first((F.col("tot_b") == 0) | (F.col("tot_c") == 0)).alias("_empty"),
    )
    agg = agg.withColumn("_unseen", F.when(F.col("_empty"), 0).otherwise(F.col("_unseen")))
    stat = F.when((F.col("_unseen") > 0) | F.col("_empty"), F.lit(None).cast("double")).otherwise(F.col("_s"))
    agg = agg.select(*k, "column", F.col("d").cast("int").alias("d"), stat.alias("statistic"), "_unseen", "_empty")
    p = F.when(F.col("_unseen") > 0, F.lit(0.0)).when(~F.col("_empty"), chi2_p_udf(F.col("statistic"), F.col("d") - 1))
    return agg.select(*k, "column", "d", "statistic", p.alias("p_value"))


def z_test(vt: DataFrame, max_values: int = 2, keys: list[str] | None = None) -> DataFrame:
    """``(column, z, p_value)`` for columns with at most ``max_values`` distinct values: pooled
    two-proportion test on the share of the smallest value."""
    k = keys or []
    t = _with_totals(vt, keys).where(F.col("d") <= max_values)
    # The smallest value: numbers in numeric order, text in binary order.
    w = Window.partitionBy(*k, "column").orderBy(F.col("vnum").asc_nulls_last(), F.col("vstr").asc_nulls_last())
    first = t.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    n1, n2 = F.col("tot_b"), F.col("tot_c")
    p1, p2 = F.try_divide("n_b", n1), F.try_divide("n_c", n2)
    p = (F.col("n_b") + F.col("n_c")) / (n1 + n2)
    den = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1), n1) + F.try_divide(F.lit(1), n2)))
    filled = (n1 > 0) & (n2 > 0)
    z = F.when(filled & (F.col("d") == 1), F.lit(0.0)).when(filled, F.try_divide(p1 - p2, den))
    out = first.select(*k, "column", z.cast("double").alias("z"), "d")
    pval = F.when(F.col("z").isNotNull() & (F.col("d") == 1), F.lit(1.0)).when(F.col("z").isNotNull(), normal_p_udf(F.col("z")))
    return out.select(*k, "column", "z", pval.alias("p_value"))


def distribution_gaps(vt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per numeric value: ``|F_b - F_c|`` and the gap to the next value, from running counts."""
    k = keys or []
    num = vt.where(F.col("vnum").isNotNull()).select(*k, "column", "vnum", "n_b", "n_c")
    # Reports by key (one per check hour) have thousands of groups, which run in parallel anyway.
    run = running_totals(num, [*k, "column"], "vnum", ["n_b", "n_c"], with_next=True, max_ranges=64 if k else MAX_RANGES)
    tot = num.groupBy(*k, "column").agg(F.sum("n_b").alias("tot_b"), F.sum("n_c").alias("tot_c"))
    run = run.join(tot if k else F.broadcast(tot), [*k, "column"])
    diff = F.abs(F.try_divide("cum_n_b", "tot_b") - F.try_divide("cum_n_c", "tot_c"))
    return run.select(*k, "column", "vnum", "n_b", "tot_b", "tot_c", diff.alias("gap"),
                      (F.col("next_vnum") - F.col("vnum")).alias("step"))


def wasserstein(vt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(column, score)``: area between the empirical distribution functions, divided by
    ``max(population std of the baseline, 0.001)``."""
    k = keys or []
    g = distribution_gaps(vt, keys)
    area = g.groupBy(*k, "column").agg(F.sum(F.coalesce(F.col("gap") * F.col("step"), F.lit(0.0))).alias("_w"),
                                   F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c"))
    num = vt.where(F.col("vnum").isNotNull())
    mean = num.groupBy(*k, "column").agg(F.try_divide(F.sum(F.col("n_b") * F.col("vnum")), F.sum("n_b")).alias("_mu"))
    var = num.join(mean if k else F.broadcast(mean), [*k, "column"]).groupBy(*k, "column").agg(
        F.try_divide(F.sum(F.col("n_b") * (F.col("vnum") - F.col("_mu")) ** 2), F.sum("n_b")).alias("_var"))
    out = area.join(var, [*k, "column"], "left")
    sd = F.greatest(F.sqrt(F.col("_var")), F.lit(0.001))
    score = F.when((F.col("tot_b") > 0) & (F.col("tot_c") > 0), F.col("_w") / sd)
    return out.select(*k, "column", score.cast("double").alias("score"))


def kolmogorov_smirnov(vt: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(column, statistic, p_value)``: two-sample statistic; exact p-value up to 10,000 values
    a side, the asymptotic Kolmogorov distribution beyond."""
    k = keys or []
    g = distribution_gaps(vt, keys)
    s = g.groupBy(*k, "column").agg(F.max("gap").alias("statistic"), F.first("tot_b").alias("tot_b"),
                                F.first("tot_c").alias("tot_c"))
    p = F.when(F.col("statistic").isNotNull(), ks_p_udf(F.col("statistic"), F.col("tot_b"), F.col("tot_c")))
    return s.select(*k, "column", "statistic", p.alias("p_value"))


DISTANCES = ["wasserstein", "jensen_shannon"]
P_VALUES = ["ks", "chi_square", "z_test"]


def every_column(result: DataFrame, roles: list[tuple[str, str]], keys: list[str] | None = None) -> DataFrame:
    """``result`` with a row for each column of ``roles``, nulls where it had none: columns without any value."""
    columns = F.explode(F.array(*[F.lit(c) for c, _ in roles])).alias("column")
    if keys:
        expected = result.select(*keys).distinct().select(*keys, columns)
    else:
        expected = result.sparkSession.range(1).select(columns)
    return expected.join(result, [*(keys or []), "column"], "left").select(*result.columns)


def drift_report(
    baseline: DataFrame,
    current: DataFrame,
    roles: list[tuple[str, str]],
    distance_threshold: float = DISTANCE_THRESHOLD,
    p_threshold: float = P_VALUE_THRESHOLD,
    baseline_rows: int | None = None,
    methods: dict[str, tuple[str, float]] | None = None,
) -> DataFrame:
    """Per column: kind, distinct values, method, score, threshold and drifted, plus the count and
    share of drifted columns.

    With more than 1,000 baseline rows numerical columns with more than 5 distinct values use the
    normed Wasserstein distance and all others Jensen-Shannon (drift when score ≥ threshold);
    otherwise Kolmogorov-Smirnov, chi-square or the z-test by distinct values (drift when the
    p-value is below the threshold). ``baseline_rows`` may be passed when already known.
    ``methods`` gives single columns another test and threshold: ``{column: (method, threshold)}``.
    A column without values on a side has no score and does not drift.
    """
    vt = value_table(baseline, current, roles)
    return drift_report_from_values(vt, roles, baseline.count() if baseline_rows is None else baseline_rows,
                                    distance_threshold, p_threshold, methods=methods)


def _scores(vt: DataFrame, method: str, keys: list[str] | None) -> DataFrame:
    """``(keys..., column, score)``: a distance or a p-value."""
    if method in DISTANCES:
        return {"wasserstein": wasserstein, "jensen_shannon": jensen_shannon}[method](vt, keys)
    tested = {"ks": kolmogorov_smirnov, "chi_square": chi_square, "z_test": z_test}[method](vt, keys=keys)
    return tested.select(*(keys or []), "column", F.col("p_value").alias("score"))


def default_method(large: Column) -> Column:
    """The test of a column by its ``kind``, its distinct values ``d`` and whether the baseline is ``large``."""
    many = (F.col("kind") == "numerical") & (F.col("d") > MANY_VALUES)
    return (F.when(large & many, "wasserstein").when(large, "jensen_shannon")
            .when(many, "ks").when(F.col("d") > 2, "chi_square").otherwise("z_test"))


def judged(scores: DataFrame, n_columns: int, distance_threshold: float, p_threshold: float,
           methods: dict[str, tuple[str, float]] | None = None, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., column, kind, n_distinct, method, score)`` with threshold, drifted and the counts of drifted columns."""
    k = keys or []
    distance = F.col("method").isin(DISTANCES)
    threshold = F.when(distance, float(distance_threshold)).otherwise(float(p_threshold))
    for column, (_, chosen) in (methods or {}).items():
        threshold = F.when(F.col("column") == column, float(chosen)).otherwise(threshold)
    rep = scores.select(*k, "column", "kind", "n_distinct", "method", "score", threshold.alias("threshold"))
    over = F.when(distance, F.col("score") >= F.col("threshold")).otherwise(F.col("score") < F.col("threshold"))
    rep = rep.withColumn("drifted", F.coalesce(over, F.lit(False)))
    counts = rep.groupBy(*k).agg(F.sum(F.col("drifted").cast("int")).cast("int").alias("n_drifted_columns"))
    rep = rep.join(counts, k) if k else rep.crossJoin(F.broadcast(counts))
    return rep.withColumn("share_drifted_columns", F.col("n_drifted_columns") / F.lit(float(n_columns)))


def drift_report_from_values(vt: DataFrame, roles: list[tuple[str, str]], baseline_rows: int | DataFrame,
                             distance_threshold: float = DISTANCE_THRESHOLD,
                             p_threshold: float = P_VALUE_THRESHOLD, keys: list[str] | None = None,
                             methods: dict[str, tuple[str, float]] | None = None) -> DataFrame:
    """:func:`drift_report` from a prepared value table; ``keys`` add group columns (one report
    per key value, e.g. per check hour). If baselines differ by key, ``baseline_rows`` is a table
    ``(keys..., baseline_rows)``."""
    k = keys or []
    tot = every_column(column_totals(vt, keys).drop("kind"), roles, keys).fillna(0, ["d"])
    kind = F.create_map(*[F.lit(x) for role in roles for x in role])[F.col("column")]
    tot = tot.withColumn("kind", kind)
    by_size = {True: vt, False: vt}
    if isinstance(baseline_rows, DataFrame):
        tot, large = tot.join(baseline_rows, k), F.col("baseline_rows") > SMALL_BASELINE_ROWS
        sizes = {r[0] for r in baseline_rows.select(large).distinct().collect()}
        if len(sizes) > 1:
            by_size = {size: vt.join(baseline_rows.where(large == size).select(*k), k) for size in sizes}
    else:
        sizes, large = {baseline_rows > SMALL_BASELINE_ROWS}, F.lit(baseline_rows > SMALL_BASELINE_ROWS)
    possible = {name: by_size[size] for size, names in ((True, DISTANCES), (False, P_VALUES)) if size in sizes for name in names}
    method, methods = default_method(large), methods or {}
    for column, (chosen, _) in methods.items():
        method = F.when(F.col("column") == column, chosen).otherwise(method)
    scores = None
    for name in dict.fromkeys([*possible, *(m for m, _ in methods.values())]):
        columns = [c for c, _ in roles if (methods[c][0] == name if c in methods else name in possible)]
        if columns:
            values = vt if any(m == name for m, _ in methods.values()) else possible[name]
            part = _scores(values.where(F.col("column").isin(columns)), name, keys).withColumn("method", F.lit(name))
            scores = part if scores is None else scores.unionByName(part)
    rep = tot.select(*k, "column", "kind", F.col("d").cast("long").alias("n_distinct"), method.alias("method"))
    return judged(rep.join(scores, [*k, "column", "method"], "left"), len(roles), distance_threshold, p_threshold, methods, keys)


def drift_tests(report: DataFrame, dataset_share: float = 0.5) -> DataFrame:
    """A pass/fail row per column, plus a dataset test failing when at least half the columns drift."""
    cols = report.select(F.lit("column_drift").alias("test"), "column", (~F.col("drifted")).alias("passed"))
    ds = report.groupBy().agg(F.max("share_drifted_columns").alias("s")).select(
        F.lit("dataset_drift").alias("test"), F.lit(None).cast("string").alias("column"),
        (F.col("s") < F.lit(dataset_share)).alias("passed"))
    return cols.unionByName(ds)


def drift_verdict(report: DataFrame, tests: DataFrame, target_report: DataFrame, target: str = "y") -> DataFrame:
    """One row: data and target drift flags and scores, drifted features and alerts."""
    data = tests.where(F.col("test") == "dataset_drift").select((~F.col("passed")).alias("data_drift_detected"))
    feats = report.groupBy().agg(
        F.max("share_drifted_columns").alias("drift_score"),
        F.sort_array(F.collect_list(F.when(F.col("drifted") & (F.col("column") != target), F.col("column"))))
        .alias("drifted_features"))
    tgt = target_report.select(F.col("drifted").alias("target_drift_detected"),
                               F.col("score").alias("target_drift_score"))
    v = data.crossJoin(feats).crossJoin(tgt)
    alerts = F.filter(F.array(F.when(F.col("data_drift_detected"), F.lit("data_drift")),
                              F.when(F.col("target_drift_detected"), F.lit("target_drift"))),
                      lambda a: a.isNotNull())
    return v.select("data_drift_detected", "target_drift_detected", F.col("drift_score").cast("double"),
                    F.col("target_drift_score").cast("double"), "drifted_features", alerts.alias("alerts"))


def column_quality(baseline: DataFrame, current: DataFrame, roles: list[tuple[str, str]],
                   approx: bool = False) -> DataFrame:
    """Per side and column: count and missing; numeric summaries with quartiles, or the number of
    distinct values and the most frequent value. Real nulls are counted, never replaced."""
    items = []
    for c, kind in roles:
        items.append(F.struct(F.lit(c).alias("column"), F.lit(kind).alias("kind"),
                              (F.col(c).cast("double") if kind == "numerical" else F.lit(None).cast("double"))
                              .alias("vnum"),
                              (F.col(c).cast("string") if kind != "numerical" else F.lit(None).cast("string"))
                              .alias("vstr"),
                              F.col(c).isNull().alias("isnull")))

    def stack(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.lit(side).alias("side"), F.explode(F.array(*items)).alias("kv")).select("side", "kv.*")

    long = stack(baseline, "baseline").unionByName(stack(current, "current"))
    g = ["side", "column", "kind"]
    basic = long.groupBy(*g).agg(
        F.count_if(~F.col("isnull")).alias("count"), F.count_if(F.col("isnull")).alias("missing"),
        F.min("vnum").alias("min"), F.max("vnum").alias("max"), F.avg("vnum").alias("mean"),
        F.stddev_samp("vnum").alias("std"))
    nums = long.where((F.col("kind") == "numerical") & F.col("vnum").isNotNull())
    if approx:
        q = nums.groupBy(*g).agg(F.percentile_approx("vnum", [0.25, 0.5, 0.75], 1000).alias("_q")).select(
            *g, F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    else:
        counts = nums.groupBy(*g, "vnum").agg(F.count(F.lit(1)).alias("cnt"))
        q = quantiles_from_counts(counts, g, "vnum", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    cats = long.where((F.col("kind") != "numerical") & F.col("vstr").isNotNull())
    vc = cats.groupBy(*g, "vstr").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*g).orderBy(F.col("cnt").desc(), F.col("vstr").asc())
    top = vc.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *g, F.col("vstr").alias("top_value"), F.col("cnt").alias("top_count"))
    if approx:
        nd = cats.groupBy(*g).agg(F.approx_count_distinct("vstr", 0.02).alias("n_distinct"))
    else:
        nd = vc.groupBy(*g).agg(F.count(F.lit(1)).alias("n_distinct"))
    out = basic.join(q, g, "left").join(nd, g, "left").join(top, g, "left")
    isnum = F.col("kind") == "numerical"
    return out.select(
        "side", "column", "kind", F.col("count").cast("long"), F.col("missing").cast("long"),
        *[F.when(isnum, F.col(c)).cast("double").alias(c) for c in ("min", "max", "mean", "std", "q25", "q50", "q75")],
        F.when(~isnum, F.coalesce(F.col("n_distinct"), F.lit(0))).cast("long").alias("n_distinct"),
        F.when(~isnum, F.col("top_value")).alias("top_value"),
        F.when(~isnum, F.col("top_count")).cast("long").alias("top_count"),
    )


def _total(cols: list[Column]) -> Column:
    """Sum of many columns as one array fold (keeps expression trees shallow)."""
    if not cols:
        return F.lit(0)
    return F.aggregate(F.array(*[c.cast("long") for c in cols]), F.lit(0).cast("long"), lambda a, x: a + x)


def dataset_quality(tables: list[tuple[str, DataFrame]], roles: list[tuple[str, str]],
                    almost: float = 0.95) -> DataFrame:
    """Per side: rows, columns per role, missing cells, duplicate and empty rows, and empty,
    constant, almost constant, duplicated and almost duplicated columns.

    Column statistics come from one value-count aggregate over stacked ``(column, value)`` rows;
    column pairs of the same type are compared row by row in one aggregate.
    """
    cols = [c for c, _ in roles]
    n_num = sum(1 for _, k in roles if k == "numerical")
    out = None
    for side, df in tables:
        d = df.select(*cols)
        types = {f.name: f.dataType.simpleString() for f in d.schema.fields}
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:] if types[a] == types[b]]
        base = d.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(~F.greatest(*[F.col(c).isNotNull() for c in cols])).alias("empty_rows"),
                     F.array(*[F.count_if(F.col(a).eqNullSafe(F.col(b))) for a, b in pairs]).cast("array<bigint>").alias("_pairs"))
        distinct_rows = d.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        long = d.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                            for c in cols])).alias("kv")).select("kv.*")
        vc = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
        per_col = vc.groupBy("c").agg(F.count(F.lit(1)).alias("nv"), F.max("n").alias("top"),
                                      F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"))
        pc = per_col.agg(F.count_if(F.col("nv") == 1).alias("constant_columns"),
                         F.sum("nulls").alias("missing_cells"),
                         F.collect_list(F.struct("top", "nulls")).alias("_cols"))
        row = base.crossJoin(distinct_rows).crossJoin(pc)
        rows = F.col("rows")
        res = row.select(
            F.lit(side).alias("side"), rows.cast("long").alias("rows"),
            F.lit(n_num).cast("int").alias("n_numerical"), F.lit(len(cols) - n_num).cast("int").alias("n_categorical"),
            F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long").alias("missing_cells"),
            (rows - F.col("_distinct")).cast("long").alias("duplicate_rows"),
            F.col("empty_rows").cast("long"),
            F.size(F.filter("_cols", lambda t: (t["nulls"] == rows) & (rows > 0))).cast("int").alias("empty_columns"),
            F.col("constant_columns").cast("int"),
            F.size(F.filter("_cols", lambda t: t["top"] >= F.lit(almost) * rows)).cast("int")
            .alias("almost_constant_columns"),
            F.size(F.filter("_pairs", lambda x: x == rows)).cast("int").alias("duplicated_columns"),
            F.size(F.filter("_pairs", lambda x: x >= F.lit(almost) * rows)).cast("int")
            .alias("almost_duplicated_columns"),
        )
        out = res if out is None else out.unionByName(res)
    return out
