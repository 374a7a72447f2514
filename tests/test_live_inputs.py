"""Inputs as live systems deliver them: folders of part files, outcomes not known yet, quoted fields."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators import drift
from driftwood.plans import streams, training


def test_streams_read_a_folder_of_part_files_like_one_file(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/monitoring_batches.parquet")
    rows.coalesce(1).write.parquet(str(tmp_path / "one" / "all"))
    part = next(p for p in os.listdir(tmp_path / "one" / "all") if p.startswith("part-"))
    os.link(tmp_path / "one" / "all" / part, tmp_path / "one" / "monitoring_batches.parquet")
    rows.repartition(3).write.parquet(str(tmp_path / "many" / "monitoring_batches.parquet"))
    one, many = (streams.upsert_current_records(spark, str(tmp_path / d)) for d in ("one", "many"))
    assert one.count() == many.count() == rows.select("record_id").distinct().count()
    assert one.exceptAll(many.select(*one.columns)).count() == 0
    assert streams.streaming_quality_counts(spark, str(tmp_path / "many")).count() > 0


@pytest.mark.parametrize("n", [1_000, 1_001])
def test_a_column_without_current_values_has_no_score_and_no_drift(spark, n):
    baseline = spark.range(n).select((F.col("id") % 2).alias("y"), F.col("id").cast("double").alias("x"), (F.col("id") % 50).alias("age"))
    current = baseline.withColumn("y", F.lit(None).cast("bigint")).withColumn("x", F.lit(None).cast("double"))
    report = drift.drift_report(baseline, current, [("y", "categorical"), ("x", "numerical"), ("age", "numerical")])
    rows = {r["column"]: r for r in report.collect()}
    assert len(rows) == 3
    assert rows["y"].score is None and not rows["y"].drifted
    assert rows["x"].score is None and not rows["x"].drifted
    assert rows["age"].score is not None


def test_without_an_evaluation_share_every_row_is_fitted(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/bank_train.parquet").where("y is not null").dropDuplicates(["id"]).limit(800)
    rows = training.add_flag_score(rows).checkpoint()
    assert training.train_model(spark, rows, str(tmp_path / "model"), eval_share=0)["n_train_rows"] == 800


def test_scoring_and_validation_fail_without_a_model_and_changed_rows_get_new_splits(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/bank_train.parquet")
    rows.where("id % 8 = 0").write.parquet(str(tmp_path / "bank_train.parquet"))
    for job in (training.score_unlabelled_clients, training.validate_model_job):
        with pytest.raises(FileNotFoundError):
            job(spark, str(tmp_path))
    before = training.ensure_splits(spark, str(tmp_path)).count()
    rows.where("id % 8 = 1").write.mode("append").parquet(str(tmp_path / "bank_train.parquet"))
    assert training.ensure_splits(spark, str(tmp_path)).count() > before
