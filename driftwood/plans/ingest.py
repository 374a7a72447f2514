"""Ingest jobs: raw training files, archives, the drift baseline and the daily training run."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.vocabulary import misspelt_values, standardise
from driftwood.plans import training as tr
from driftwood.plans.tables import table
from driftwood.schema import FEATURES, KEY, TARGET, client_schema
from driftwood.sources import files
from driftwood.sources.storage import committed, exists, job_dir, list_names, write_table


def ingest_training_csv(spark: SparkSession, landing: str, out: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Every ``*train*.csv`` of the landing folder read with the declared client schema, with
    ``source_file``; written as the raw training table when ``out`` is given."""
    df = files.read_header_csv(spark, landing, "*train*.csv", client_schema(True), root)
    if out:
        write_table(df, out)
        df = spark.read.parquet(out)
    return df


def archived_rows(raw: DataFrame, folder_prefix: str, root: str | None = None,
                  report: str | None = None) -> DataFrame:
    """CSV members of the ZIP archives among ``binaryFile``-shaped rows under ``folder_prefix``;
    unreadable archives are skipped and, with ``report``, written there."""
    archives = raw.where(F.col("path").startswith(folder_prefix) & F.col("path").endswith(".zip"))
    rows, skipped = files.read_zipped_csv(archives, client_schema(True), root)
    if report:
        write_table(skipped, report)
    return rows


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows of the landing area's file table (``binaryFile`` layout: path, content)."""
    raw = table(spark, data_dir, "raw_files")
    return archived_rows(raw, "/data/raw/archives/", report=job_dir(spark, data_dir, "zip_report"))


BASELINE_COLUMNS = [KEY] + FEATURES + [TARGET, "many_no"]


def build_baseline_snapshot(spark: SparkSession, baseline: str, splits: str | None,
                            raw: DataFrame | None) -> DataFrame:
    """The drift baseline, created once: kept if committed, else built from the train split
    (features joined to labels by id), else from the raw labelled rows; fails without a source.

    The write commits atomically (readers only trust a committed table), so a stopped run leaves
    no baseline and a rerun builds the same rows.
    """
    if committed(spark, baseline):
        return spark.read.parquet(baseline)
    if splits and committed(spark, f"{splits}/features") and committed(spark, f"{splits}/labels"):
        feats = spark.read.parquet(f"{splits}/features").where(F.col("split") == "train")
        labels = spark.read.parquet(f"{splits}/labels").where(F.col("split") == "train").select(KEY, TARGET)
        rows = feats.join(labels, KEY).select(*BASELINE_COLUMNS)
    elif raw is not None:
        rows = raw.select(*[c for c in BASELINE_COLUMNS if c != "many_no"], F.lit(None).cast("int").alias("many_no"))
    else:
        raise FileNotFoundError("no baseline, no training split and no raw training data")
    write_table(rows, baseline)
    return spark.read.parquet(baseline)


def build_baseline_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tr.ensure_splits(spark, data_dir)
    return build_baseline_snapshot(spark, job_dir(spark, data_dir, "baseline"), tr.splits_dir(spark, data_dir),
                                   table(spark, data_dir, "bank_train"))


def run_key(spark: SparkSession, landing: str) -> str:
    """Identity of the raw input: names, sizes and times of the training files."""
    paths = files.matching_files(spark, landing, "*train*.csv")
    fs_meta = spark.read.format("binaryFile").option("pathGlobFilter", "*train*.csv").load(landing) \
        .select("path", "length", "modificationTime").collect()
    text = "|".join(sorted(f"{r['path']}:{r['length']}:{r['modificationTime']}" for r in fs_meta)) or "|".join(paths)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def daily_training_run(spark: SparkSession, landing: str, gates: DataFrame, out: str, root: str | None = None,
                       reuse_splits: bool = False) -> DataFrame:
    """Ingest, prepare splits, train, validate and record the gate verdict for one run.

    Each run's outputs go to ``runs/<key>`` where the key identifies the raw files, so a rerun on
    unchanged files writes the same splits, and changed files never reuse old ones. Splits are
    reused only on request. A model that passes is appended to the registry; when the gate fails
    the registry, and so the current model, is unchanged.
    """
    key = run_key(spark, landing)
    run = f"{out}/runs/{key}"
    raw = ingest_training_csv(spark, landing, f"{run}/raw", root)
    n_raw = raw.count()
    if n_raw == 0:
        raise ValueError("the raw training files hold no rows")
    splits = f"{run}/splits"
    if not (reuse_splits and committed(spark, f"{splits}/features") and committed(spark, f"{splits}/labels")):
        tr.prepare_splits(raw.drop("source_file"), splits)
    rows = spark.read.parquet(f"{splits}/features").join(spark.read.parquet(f"{splits}/labels"), [KEY, "split"])
    quarantined = spark.read.parquet(f"{splits}/quarantine").distinct().count()
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    model_path = f"{run}/model-{uuid.uuid4().hex}"  # a promoted model stays as it is when the run is repeated
    summary = tr.train_model(spark, rows.where(F.col("split") == "train").drop("split"), model_path)
    metrics = tr.validate(spark, model_path, rows.where(F.col("split") == "test").drop("split"), gates,
                          f"{run}/validation")
    m = {r["metric"]: r["value"] for r in metrics.collect()}
    passed = bool(m.get("passed", 0.0) >= 1.0)
    result = spark.createDataFrame(
        [(n_raw, quarantined, counts.get("train", 0), counts.get("test", 0), summary["best_trees"],
          m.get("roc_auc"), passed)],
        "n_raw_rows bigint, n_quarantined bigint, n_train bigint, n_test bigint, best_trees int, "
        "roc_auc double, passed boolean")
    write_table(result, f"{run}/result")
    if passed:
        reg = spark.createDataFrame([(key, model_path, m.get("roc_auc"))], "run string, model string, roc_auc double")
        reg = reg.withColumn("promoted_at", F.current_timestamp())
        reg.write.mode("append").parquet(f"{out}/registry")
    return spark.read.parquet(f"{run}/result")


def current_model(spark: SparkSession, out: str) -> str | None:
    """The most recently promoted model of a training area (None before the first promotion)."""
    if not exists(spark, f"{out}/registry") or not list_names(spark, f"{out}/registry"):
        return None
    row = spark.read.parquet(f"{out}/registry").orderBy(F.col("promoted_at").desc()).first()
    return row["model"] if row else None


def standardise_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the client and contact tables with misspelt categories put right, and list every value that was not standard."""
    tables = {name: table(spark, data_dir, name) for name in ("bank_train", "bank_test", "monitoring_batches")}
    for name, rows in tables.items():
        write_table(standardise(rows), job_dir(spark, data_dir, "standard_values", f"{name}.parquet"))
    return misspelt_values(list(tables.values()))
