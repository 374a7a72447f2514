"""Laws of whole jobs: additive SHAP values, restartable streams, odd input rows."""

import tempfile

import numpy as np
import pytest

from driftwood.operators import model as md
from driftwood.plans import monitoring, training
from driftwood.streaming import deliveries as dv


def test_tree_shap_is_additive(spark):
    rng = np.random.default_rng(0)
    x = rng.random((400, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] + 0.1 * rng.random(400)) > 0.8).astype(float)
    rows = [(i, float(a), float(b), float(c), float(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, f0 double, f1 double, f2 double, y double")
    model = md.fit_classifier(df, ["f0", "f1", "f2"], "y", max_iter=3, max_depth=3)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model.write().overwrite().save(f"{path}/gbt")
    nodes = md.tree_nodes(spark, path, 3)
    trees = {int(t): g.reset_index(drop=True) for t, g in nodes.groupby("treeID")}
    phi, base = md.shap_values(trees, list(model.treeWeights), x[:50], 3)
    from pyspark.ml.feature import VectorAssembler

    feats = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(df.where("id < 50"))
    scored = md.prefix_scores(model, feats, 3).orderBy("id").select("score_3").collect()
    logit = np.array([math_logit(r["score_3"]) for r in scored])
    assert np.allclose(phi.sum(axis=1) + base, logit, atol=1e-6)


def math_logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def test_stream_restart_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = sf001
    dv.quality_counts_stream(spark, src, out, f"{out}/checkpoint", pattern="monitoring_batches.parquet")
    first = dv.quality_counts_table(spark, out).orderBy("batch_id").collect()
    dv.quality_counts_stream(spark, src, out, f"{out}/checkpoint", pattern="monitoring_batches.parquet")
    second = dv.quality_counts_table(spark, out).orderBy("batch_id").collect()
    assert first == second
    whole = spark.read.parquet(f"{src}/monitoring_batches.parquet")
    assert sum(r["rows"] for r in first) == whole.count()
    assert len({r["batch_id"] for r in first}) == len(first)


def test_current_records_one_row_per_record(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dv.merge_current_records(spark, sf001, f"{out}/t", f"{out}/c", pattern="monitoring_batches.parquet")
    cur = dv.current_table(spark, f"{out}/t")
    whole = spark.read.parquet(f"{sf001}/monitoring_batches.parquet")
    assert cur.count() == whole.select("record_id").distinct().count()
    batch = monitoring.current_table(spark, sf001) if hasattr(monitoring, "current_table") else None
    if batch is not None:
        assert cur.exceptAll(batch.select(*cur.columns)).count() == 0


def test_prepare_splits_quarantine_and_sizes(spark):
    # Made-up labelled clients: a verbatim repeat, a null label and an id with two versions.
    base = [(i, "no", "yes", "no", i % 2) for i in range(20)]
    rows = base + [base[0], (100, "no", "no", "no", None), (101, "no", "no", "no", 1),
                   (101, "yes", "no", "no", 1)]
    df = spark.createDataFrame(rows, "id long, default string, housing string, loan string, y long")
    out, quarantined = training.prepare_splits(df)
    assert out.count() == 20
    assert quarantined.count() == 3
    assert out.where("split = 'test'").count() == 4
    assert out.select("id").distinct().count() == 20
