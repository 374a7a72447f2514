"""Drift and data-quality jobs: the training baseline against current contact records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions.running import running_totals
from driftwood.operators import drift as dr
from driftwood.operators.baseline import drift_against, index_baseline
from driftwood.operators.drift import _total
from driftwood.operators.features import align_columns, select_by_role
from driftwood.operators.onset import drift_onset
from driftwood.operators.records import current_records
from driftwood.plans.tables import current_table, table, utc_day
from driftwood.schema import CATEGORICAL, FEATURES, NUMERICAL, STRING_CATEGORICAL, TARGET, client_schema
from driftwood.sources.contents import file_value_counts
from driftwood.sources.files import infer_integer_columns, read_by_suffix
from driftwood.sources.storage import job_dir, materialize, write_table

QUALITY_COLUMNS = FEATURES + [TARGET]


def thresholds(spark: SparkSession, data_dir: str, gate: str) -> dict[str, tuple[str, float, bool]]:
    """``{metric: (op, value, enforced)}`` of one gate (a small configuration table)."""
    rows = table(spark, data_dir, "gate_thresholds").where(F.col("gate") == gate).distinct().collect()
    return {r["metric"]: (r["op"], float(r["value"]), bool(r["enforced"])) for r in rows}


def drift_thresholds(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    t = thresholds(spark, data_dir, "drift")
    dist = t.get("feature_drift_distance", (">=", dr.DISTANCE_THRESHOLD, True))[1]
    p = t.get("data_drift_p_value", ("<", dr.P_VALUE_THRESHOLD, True))[1]
    return dist, p


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "bank_train"), current_table(spark, data_dir)


def _values(spark: SparkSession, data_dir: str, kinds: str) -> DataFrame:
    """The baseline/current value table of one role group, stored once per job: every statistic
    reads it instead of rescanning and restacking both tables."""
    b, c = _pair(spark, data_dir)
    return materialize(spark, dr.value_table(b, c, _roles(kinds)), job_dir(spark, data_dir, f"values_{kinds}"))


def _roles(kinds: str = "all") -> list[tuple[str, str]]:
    num = [(c, "numerical") for c in NUMERICAL]
    cat = [(c, "categorical") for c in CATEGORICAL] + [(TARGET, "categorical")]
    return {"numerical": num, "categorical": cat, "all": num + cat}[kinds]


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.every_column(dr.wasserstein(_values(spark, data_dir, "numerical")), _roles("numerical"))


def approx_drift_wasserstein(spark: SparkSession, data_dir: str, resolution: float = 0.002) -> DataFrame:
    """Normed Wasserstein distance on values rounded to ``resolution`` baseline standard deviations.

    Moving every value by at most half a step moves each distribution by at most half a step in
    Wasserstein distance, so the normed score is within ``resolution`` of the exact one, while the
    count table shrinks to a bounded number of distinct values per column.
    """
    b, c = _pair(spark, data_dir)
    roles = _roles("numerical")
    sd = dr.stacked_values(b, roles, 0).groupBy("column").agg(F.stddev_pop("vnum").alias("_sd"))
    step = F.greatest(F.col("_sd"), F.lit(0.001)) * F.lit(resolution)
    both = dr.stacked_values(b, roles, 0).unionByName(dr.stacked_values(c, roles, 1))
    both = both.join(F.broadcast(sd), "column").withColumn("vnum", F.round(F.col("vnum") / step) * step)
    vt = both.groupBy("column", "kind", "vnum", "vstr").agg(
        F.count_if(F.col("side") == 0).alias("n_b"), F.count_if(F.col("side") == 1).alias("n_c"))
    # Normalise by the exact baseline spread, not the rounded one.
    area = dr.distribution_gaps(vt).groupBy("column").agg(
        F.sum(F.coalesce(F.col("gap") * F.col("step"), F.lit(0.0))).alias("_w"))
    return area.join(F.broadcast(sd), "column").select(
        "column", (F.col("_w") / F.greatest(F.col("_sd"), F.lit(0.001))).alias("score"))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.every_column(dr.jensen_shannon(_values(spark, data_dir, "categorical")), _roles("categorical"))


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.every_column(dr.kolmogorov_smirnov(_values(spark, data_dir, "numerical")), _roles("numerical"))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.every_column(dr.chi_square(_values(spark, data_dir, "categorical")), _roles("categorical")).fillna(0, ["d"])


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.z_test(_values(spark, data_dir, "all"))


def data_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    dist, p = drift_thresholds(spark, data_dir)
    n_base = table(spark, data_dir, "bank_train").count()
    return dr.drift_report_from_values(_values(spark, data_dir, "all"), _roles("all"), n_base, dist, p)


#: Tests that suit single columns better than the defaults: ``{column: (method, threshold)}``.
CHOSEN_METHODS = {"age": ("ks", 0.05), "duration": ("wasserstein", 0.2), "job": ("chi_square", 0.05), TARGET: ("z_test", 0.05)}


def drift_report_chosen_methods(spark: SparkSession, data_dir: str, methods: dict[str, tuple[str, float]] | None = None) -> DataFrame:
    """The data drift report with another test and threshold for single columns (by default ``CHOSEN_METHODS``)."""
    methods = CHOSEN_METHODS if methods is None else methods
    dist, p = drift_thresholds(spark, data_dir)
    n_base = table(spark, data_dir, "bank_train").count()
    report = dr.drift_report_from_values(_values(spark, data_dir, "all"), _roles("all"), n_base, dist, p, methods=methods)
    return report.select("column", "method", "score", "threshold", "drifted", F.col("column").isin(*methods).alias("chosen"))


def target_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    dist, p = drift_thresholds(spark, data_dir)
    n_base = table(spark, data_dir, "bank_train").count()
    vt = _values(spark, data_dir, "all").where(F.col("column") == TARGET)
    rep = dr.drift_report_from_values(vt, [(TARGET, "categorical")], n_base, dist, p)
    return rep.select("column", "n_distinct", "method", "score", "threshold", "drifted")


def drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.drift_tests(data_drift_report(spark, data_dir))


def drift_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = data_drift_report(spark, data_dir)
    return dr.drift_verdict(rep, dr.drift_tests(rep), target_drift_report(spark, data_dir))


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    b, c = _pair(spark, data_dir)
    return dr.column_quality(b, c, _roles("all"))


def approx_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    b, c = _pair(spark, data_dir)
    return dr.column_quality(b, c, _roles("all"), approx=True)


def dataset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    b, c = _pair(spark, data_dir)
    return dr.dataset_quality([("baseline", b), ("current", c)], _roles("all"))


def quality_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-cell and duplicate-row shares of the delivered data against configured limits."""
    from driftwood.operators.evaluate import compare

    d = table(spark, data_dir, "monitoring_batches")
    cells = d.agg(F.count(F.lit(1)).alias("rows"),
                  _total([F.count_if(F.col(c).isNull()) for c in QUALITY_COLUMNS]).alias("nulls"))
    distinct = d.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    s = cells.crossJoin(distinct)
    shares = s.select(F.explode(F.array(
        F.struct(F.lit("missing_share").alias("metric"),
                 (F.col("nulls") / (F.lit(len(QUALITY_COLUMNS)) * F.col("rows"))).alias("value")),
        F.struct(F.lit("duplicate_share").alias("metric"),
                 ((F.col("rows") - F.col("distinct_rows")) / F.col("rows")).alias("value")),
    )).alias("m")).select("m.*")
    lim = table(spark, data_dir, "gate_thresholds").where(F.col("gate") == "data_quality") \
        .select("metric", "op", F.col("value").alias("threshold")).dropDuplicates(["metric"])
    j = shares.join(F.broadcast(lim), "metric", "left")
    return j.select("metric", F.col("value").cast("double"), F.col("threshold").cast("double"),
                    F.coalesce(~compare(F.col("op"), F.col("value"), F.col("threshold")), F.lit(False))
                    .alias("alert"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact day: rows by lateness band, greatest and 95th-percentile delay."""
    d = table(spark, data_dir, "monitoring_batches").distinct()
    first = d.groupBy("record_id").agg(F.min("received_at").alias("_first"))
    rows = d.join(first, "record_id").where(F.col("received_at") == F.col("_first"))
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    rows = rows.select(utc_day(F.col("event_time")).alias("day"), delay.alias("_us"))
    hour = 3_600_000_000
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_us") <= hour).alias("on_time"),
        F.count_if((F.col("_us") > hour) & (F.col("_us") <= 24 * hour)).alias("late_hour_day"),
        F.count_if(F.col("_us") > 24 * hour).alias("late_day_plus"),
        F.floor(F.max("_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    )
    # Nearest-rank 95th percentile: the smallest delay that at least 95% of rows do not exceed.
    secs = rows.select("day", F.floor(F.col("_us") / 1_000_000).cast("long").alias("s"))
    counts = secs.groupBy("day", "s").agg(F.count(F.lit(1)).alias("cnt"))
    counts = counts.withColumn("day_n", F.unix_date("day"))
    run = running_totals(counts, ["day_n"], "s", ["cnt"])
    tot = counts.groupBy("day_n").agg(F.sum("cnt").alias("_n"))
    p95 = run.join(F.broadcast(tot), "day_n").where(F.col("cum_cnt") * 100 >= F.col("_n") * 95) \
        .groupBy("day").agg(F.min("s").alias("p95_delay_seconds"))
    return agg.join(p95, "day", "left")


def label_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact day: records, labelled records, labels on first arrival, median label delay."""
    from driftwood.functions.quantiles import exact_quantiles

    d = table(spark, data_dir, "monitoring_batches").distinct()
    per = d.groupBy("record_id").agg(
        F.min("event_time").alias("event_time"), F.min("received_at").alias("first_received"),
        F.min(F.when(F.col("y").isNotNull(), F.col("received_at"))).alias("labelled_at"))
    per = per.select(utc_day(F.col("event_time")).alias("day"), "first_received", "labelled_at",
                     ((F.unix_micros("labelled_at") - F.unix_micros("first_received")) / 3.6e9).alias("delay_h"))
    agg = per.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"), F.count("labelled_at").alias("labelled"),
        F.count_if(F.col("labelled_at") == F.col("first_received")).alias("labelled_on_arrival"))
    delayed = per.where(F.col("labelled_at") > F.col("first_received")).withColumn("day_n", F.unix_date("day"))
    med = exact_quantiles(delayed, ["day_n"], "delay_h", {"median": 0.5}) \
        .select(F.date_from_unix_date("day_n").alias("day"), F.col("median").alias("median_delay_hours"))
    return agg.join(med, "day", "left").select("day", F.col("records").cast("long"), F.col("labelled").cast("long"),
                                               F.col("labelled_on_arrival").cast("long"), "median_delay_hours")


def drift_monitoring_run(spark: SparkSession, data_dir: str, with_quality: bool = True,
                         out_dir: str | None = None, baseline_file: str = "bank_train.parquet",
                         deliveries_file: str = "monitoring_batches.parquet") -> DataFrame:
    """Aligned baseline and current records: writes the drift, target drift, test and quality
    tables and returns the verdict row recomputed from the written reports.

    Input files are Parquet or header CSV files, told apart by suffix; any other suffix fails."""
    out = out_dir or job_dir(spark, data_dir, "drift_monitoring_run")
    baseline, deliveries = (infer_integer_columns(read_by_suffix(spark, f"{data_dir.rstrip('/')}/{name}")) if name.endswith(".csv")
                            else read_by_suffix(spark, f"{data_dir.rstrip('/')}/{name}") for name in (baseline_file, deliveries_file))
    base, cur = align_columns(baseline, current_records(deliveries))
    roles = select_by_role(base, cur)
    dist, p = drift_thresholds(spark, data_dir)
    n_base = base.count()
    vt = dr.value_table(base, cur, roles)
    # The shared value table feeds every report; write it once so each report reads it back.
    write_table(vt, f"{out}/value_table")
    vt = spark.read.parquet(f"{out}/value_table")
    report = dr.drift_report_from_values(vt, roles, n_base, dist, p)
    target = [r for r in roles if r[0] == TARGET]
    treport = dr.drift_report_from_values(vt.where(F.col("column") == TARGET), target, n_base, dist, p)
    write_table(report, f"{out}/data_drift")
    write_table(treport.select("column", "n_distinct", "method", "score", "threshold", "drifted"),
                f"{out}/target_drift")
    report = spark.read.parquet(f"{out}/data_drift")
    tests = dr.drift_tests(report)
    write_table(tests, f"{out}/drift_tests")
    if with_quality:
        write_table(dr.column_quality(base, cur, roles), f"{out}/column_quality")
        write_table(dr.dataset_quality([("baseline", base), ("current", cur)], roles), f"{out}/dataset_quality")
    return dr.drift_verdict(report, spark.read.parquet(f"{out}/drift_tests"),
                            spark.read.parquet(f"{out}/target_drift"))


def landing_file_drift(spark: SparkSession, data_dir: str, folder: str = "/data/raw/landing/") -> DataFrame:
    """Each file of ``raw_files`` under ``folder``, compared with the training baseline before it is used.

    All files are compared in one pass. A file that cannot be read, or has neither a Parquet nor a CSV suffix, has an error
    and nothing else.
    """
    files = table(spark, data_dir, "raw_files").where(F.col("path").startswith(folder))
    schema = T.StructType([f for f in client_schema() if f.name in QUALITY_COLUMNS])
    out = job_dir(spark, data_dir, "landing_drift")
    counts = materialize(spark, file_value_counts(files, schema), f"{out}/counts")
    index = index_baseline(table(spark, data_dir, "bank_train"), _roles(), f"{out}/baseline")
    kinds = spark.createDataFrame(_roles(), "column string, kind string")
    values = counts.select("path", "column", "vnum", "vstr", "n_c").join(F.broadcast(kinds), "column")
    report = drift_against(index, values.select("path", "column", "kind", "vnum", "vstr", "n_c"), ["path"], *drift_thresholds(spark, data_dir))
    drifted = report.where("drifted").groupBy("path").agg(F.sort_array(F.collect_list("column")).alias("drifted"))
    per_file = counts.where("column is null").select("path", "n_rows", "columns", "error").join(drifted, "path", "left")
    found = F.when(F.col("error").isNull(), F.coalesce("drifted", F.array().cast("array<string>")))
    compared = F.when(F.col("error").isNull(), F.size("columns"))
    return per_file.select(
        "path", "n_rows", compared.alias("n_compared"), F.try_divide(F.size(found).cast("double"), compared).alias("share_drifted"),
        F.array_remove(found, TARGET).alias("drifted_features"),
        F.when(F.array_contains("columns", TARGET), F.array_contains(found, TARGET)).alias("target_drifted"), "error")


def drift_onset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each column of the contacts began to differ most from before."""
    categorical = [*(c for c in STRING_CATEGORICAL if c != "month"), TARGET]  # the month only dates the contact
    return drift_onset(current_table(spark, data_dir), NUMERICAL, categorical, job_dir(spark, data_dir, "drift_onset"))
