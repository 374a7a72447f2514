"""Perturbation jobs: drifted copies of the baseline for robustness and monitor tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.operators import drift as dr
from driftwood.operators import perturb as pt
from driftwood.operators.sampling import sample_exact
from driftwood.plans.monitoring import drift_thresholds
from driftwood.plans.tables import baseline_rows, table
from driftwood.schema import CATEGORICAL, FEATURES, KEY, NUMERICAL, TARGET
from driftwood.sources.storage import job_dir, materialize, write_table

SEED = 42


def add_gaussian_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.add_gaussian_noise(baseline_rows(spark, data_dir), "age", 0.1, SEED)


def shift_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.shift_mean(baseline_rows(spark, data_dir), "balance", 0.2)


def scale_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.scale_variance(baseline_rows(spark, data_dir), "campaign", 1.5)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.inject_outliers(baseline_rows(spark, data_dir), "duration", 0.05, SEED)


def shift_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.shift_categories(baseline_rows(spark, data_dir), "job", 0.1, seed=SEED)


def inject_new_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.inject_new_category(baseline_rows(spark, data_dir), "education", "DRIFT_CATEGORY", 0.05, SEED)


def flip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.flip_labels(baseline_rows(spark, data_dir), TARGET, 0.1, SEED)


def add_target_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label drift on a numeric target with many values (call duration): noise on exactly 10%."""
    return pt.flip_labels(baseline_rows(spark, data_dir), "duration", 0.1, SEED)


def conditional_target_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.conditional_target_shift(baseline_rows(spark, data_dir), TARGET, "balance", 0.3)


def stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated baseline, written once per run so that every perturbation reads it back
    instead of deduplicating the raw table again."""
    return materialize(spark, baseline_rows(spark, data_dir), job_dir(spark, data_dir, "baseline_rows"))


def drift_specs(spark: SparkSession, data_dir: str) -> list[dict]:
    """The perturbation specs (a small configuration table) as dictionaries."""
    return [r.asDict(recursive=True) for r in table(spark, data_dir, "drift_specs").collect()]


def apply_drift_spec(spark: SparkSession, data_dir: str, scenario: str = "severe_data_drift") -> DataFrame:
    """The feature specs of one scenario applied to the baseline, numerical before categorical."""
    base = stored_baseline(spark, data_dir)
    specs = [s for s in drift_specs(spark, data_dir)
             if s["scenario"] == scenario and s["kind"] in ("numerical", "categorical")]
    kept, _ = pt.plan_specs(base, specs, TARGET)
    return pt.apply_specs(base, kept, SEED, scenario)


SCENARIO_COLUMNS = ["scenario", KEY, *FEATURES, TARGET]


def _scenario_row(df: DataFrame, scenario: str) -> DataFrame:
    """Scenario tag first; numeric columns except ``day`` as double."""
    cols = [F.lit(scenario).alias("scenario"), F.col("id")]
    for c in SCENARIO_COLUMNS[2:]:
        if c in NUMERICAL or c == TARGET:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def build_scenarios(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str], DataFrame]:
    """``(scenario rows, report of rejected scenarios and skipped specs, valid scenario names,
    the stored baseline)``."""
    base = stored_baseline(spark, data_dir)
    n = base.count()
    specs = drift_specs(spark, data_dir)
    names = sorted({s["scenario"] for s in specs})
    tables, report, valid = [], [], []
    for name in names:
        mine = [s for s in specs if s["scenario"] == name]
        try:
            kept, skipped = pt.plan_specs(base, mine, TARGET)
        except ValueError as e:
            report.append((name, None, "rejected", str(e)))
            continue
        report += [(name, s.get("spec_id"), "skipped", why) for s, why in skipped]
        valid.append(name)
        tables.append(_scenario_row(pt.apply_specs(base, kept, SEED, name, n=n), name))
    rows = _scenario_row(base.limit(0), "")
    for t in tables:
        rows = rows.unionByName(t)
    rep = spark.createDataFrame(report, "scenario string, spec_id bigint, outcome string, reason string")
    return rows, rep, valid, base


def make_drift_scenarios(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the scenario table partitioned by scenario and the spec report; returns the rows read back."""
    out = out_dir or job_dir(spark, data_dir, "drift_scenarios")
    rows, rep, _, _ = build_scenarios(spark, data_dir)
    write_table(rows, f"{out}/scenarios", partition_by=["scenario"])
    write_table(rep, f"{out}/report")
    back = spark.read.parquet(f"{out}/scenarios")
    return back.select(*SCENARIO_COLUMNS)


def make_monitoring_batch(spark: SparkSession, data_dir: str, batch_size: int | None = 500,
                          apply_drift: bool = False, scenario: str = "severe_data_drift",
                          out_dir: str | None = None) -> DataFrame:
    """Exactly ``min(batch_size, n)`` baseline rows (``n // 4`` when unset), optionally perturbed by
    a scenario with statistics from the batch itself; writes the batch table."""
    base = baseline_rows(spark, data_dir)
    size = batch_size if batch_size is not None else base.count() // 4
    batch = sample_exact(base, size, "id", SEED, "batch")
    if apply_drift:
        specs = [s for s in drift_specs(spark, data_dir) if s["scenario"] == scenario]
        kept, _ = pt.plan_specs(batch, specs, TARGET)
        batch = pt.apply_specs(batch, kept, SEED, scenario)
    out = out_dir or job_dir(spark, data_dir, "monitoring_batch")
    write_table(batch, out)
    return spark.read.parquet(out)


def scenario_drift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every valid scenario table against the baseline, per column."""
    rows, _, valid, base = build_scenarios(spark, data_dir)
    out = job_dir(spark, data_dir, "scenario_drift_matrix")
    write_table(rows, f"{out}/scenarios", partition_by=["scenario"])
    rows = spark.read.parquet(f"{out}/scenarios")
    n = base.count()
    dist, _ = drift_thresholds(spark, data_dir)
    roles = [(c, "numerical") for c in NUMERICAL] + [(c, "categorical") for c in CATEGORICAL] + [(TARGET, "categorical")]
    reports = []
    for name in valid:
        cur = rows.where(F.col("scenario") == name)
        rep = dr.drift_report(base, cur, roles, dist, baseline_rows=n)
        reports.append(rep.select(F.lit(name).alias("scenario"), "column", "method", "score", "drifted"))
    out_df = reports[0]
    for r in reports[1:]:
        out_df = out_df.unionByName(r)
    return out_df


#: The perturbations that each kind of spec knows.
DRIFT_TYPES = {
    "numerical": ["gaussian_noise", "shift_mean", "scale_variance", "outlier_injection"],
    "categorical": ["category_shift", "new_category"],
    "concept": ["label_flip", "conditional_shift"],
}


def spec_faults(specs: DataFrame, table: DataFrame) -> DataFrame:
    """The specs that cannot be applied to ``table``, each with the first reason that holds, and whether its scenario is rejected."""
    texts = [f.name for f in table.schema.fields if f.dataType.typeName() == "string"]
    kind, column, drift_type = F.col("kind"), F.col("column_name"), F.col("drift_type")
    known = F.lit(False)
    for name, types in DRIFT_TYPES.items():
        known = known | ((kind == name) & drift_type.isin(types))

    def absent(name: Column) -> Column:
        return ~F.coalesce(name.isin(table.columns), F.lit(False))

    condition = (drift_type == "conditional_shift") & absent(F.col("params.condition_feature"))
    missing = absent(column) | ((kind == "concept") & (absent(F.col("target_column")) | condition))
    wrong = ((kind == "numerical") & column.isin(texts)) | ((kind == "categorical") & ~column.isin(texts))
    same = Window.partitionBy([c for c in specs.columns if c != "spec_id"]).orderBy("spec_id")
    reason = (F.when(~F.coalesce(known, F.lit(False)), "unknown drift_type")
              .when((kind != "concept") & (column == F.col("target_column")), "target").when(missing, "absent column")
              .when(wrong, "wrong type").when(F.col("repeat") > 1, "repeated"))
    judged = specs.withColumn("repeat", F.row_number().over(same)).withColumn("reason", reason)
    rejected = F.coalesce(F.max(F.col("reason") == "unknown drift_type").over(Window.partitionBy("scenario")), F.lit(False))
    return judged.withColumn("scenario_rejected", rejected).where(F.col("reason").isNotNull()).select(
        "spec_id", "scenario", "column_name", "drift_type", "reason", "scenario_rejected")


def drift_scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which specs of ``drift_specs`` cannot be applied to the labelled clients, and why."""
    return spec_faults(table(spark, data_dir, "drift_specs"), table(spark, data_dir, "bank_train"))
