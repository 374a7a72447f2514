"""Training-side jobs: validated splits, target encoding, the classifier, scoring and validation.

Jobs that produce artefacts (splits, models, scores, metrics) write them under an output folder on
shared storage. A model counts as saved once its metadata is written, which happens last, so a job
stopped half-way leaves no model that could be loaded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators import evaluate as ev
from driftwood.operators import model as md
from driftwood.operators.features import add_flag_score
from driftwood.operators.sampling import sample_exact, stratified_kfold, stratified_split
from driftwood.plans.tables import table
from driftwood.schema import FEATURES, KEY, NUMERICAL, TARGET, client_schema
from driftwood.sources.storage import committed, exists, input_version, job_dir, materialize, write_table

MODEL_FEATURES = FEATURES + ["many_no"]
SPLIT_COLUMNS = [KEY, "split", *MODEL_FEATURES, TARGET]
SEED = 42
FOLD_SEED = 0


# --- Splits ------------------------------------------------------------------------------------


def checked_rows(df: DataFrame, label: str = TARGET, key: str = KEY) -> DataFrame:
    """Verbatim repeats once, with ``_clean``: whether a row has a label and an id that no other labelled row has."""
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is absent")
    d = df.distinct()
    # Rows without an id need no comparison, so they are spread over all tasks.
    same_id = Window.partitionBy(key, F.when(F.col(key).isNull(), F.xxhash64(*df.columns)))
    alone = F.count(label).over(same_id) == 1
    return d.withColumn("_clean", F.col(label).isNotNull() & F.col(key).isNotNull() & alone)


def labelled_rows(df: DataFrame, label: str = TARGET, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: verbatim repeats once; rows with a null label and every row of an
    id that still appears with differing values are set aside."""
    return _parted(checked_rows(df, label, key))


def _parted(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return checked.where("_clean").drop("_clean"), checked.where("not _clean").drop("_clean")


def prepare_splits(df: DataFrame, out_dir: str | None = None, test_size: float = 0.2,
                   seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """``(rows with split, quarantined rows)``: validate, add ``many_no``, split 80/20 stratified by
    label. With ``out_dir``, writes features and labels partitioned by split, and the quarantine."""
    if TARGET not in df.columns:
        raise ValueError("the labelled table has no label column")
    if df.limit(1).count() == 0:
        raise ValueError("the labelled table is empty")
    checked = checked_rows(df)
    if out_dir:
        spark = df.sparkSession
        # The checked rows feed the quarantine, the class counts, the exact pick and three outputs: store them once.
        checked = materialize(spark, checked, f"{out_dir}/_checked")
    clean, quarantined = _parted(checked)
    if out_dir:
        write_table(quarantined, f"{out_dir}/quarantine")
        quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    rows = stratified_split(add_flag_score(clean), TARGET, KEY, test_size, seed)
    if out_dir:
        write_table(rows.select(*SPLIT_COLUMNS), f"{out_dir}/rows", ["split"])
        rows = split_rows(spark, out_dir)
        write_table(rows.drop(TARGET), f"{out_dir}/features", ["split"])
        write_table(rows.select(KEY, "split", TARGET), f"{out_dir}/labels", ["split"])
    return rows, quarantined


def split_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Features and label of both splits. They are stored together too, so that no reader has to join them."""
    return spark.read.parquet(f"{out_dir}/rows").select(*SPLIT_COLUMNS)


def splits_dir(spark: SparkSession, data_dir: str) -> str:
    """Splits belong to the files they were made from: changed files get new ones."""
    return job_dir(spark, data_dir, "training", input_version(table(spark, data_dir, "bank_train")), "splits")


def ensure_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split dataset of ``bank_train``, written on first use."""
    out = splits_dir(spark, data_dir)
    if not all(committed(spark, f"{out}/{part}") for part in ("rows", "features", "labels")):
        prepare_splits(table(spark, data_dir, "bank_train"), out)
    return split_rows(spark, out)


def prepare_training_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = prepare_splits(table(spark, data_dir, "bank_train"), splits_dir(spark, data_dir))
    return rows.select(KEY, TARGET, "many_no", "split")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = labelled_rows(table(spark, data_dir, "bank_train"))
    return stratified_split(clean, TARGET, KEY, 0.2, SEED).select(KEY, TARGET, "split")


def random_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from driftwood.operators.sampling import random_split

    return random_split(table(spark, data_dir, "bank_test").distinct(), KEY, 0.2, SEED).select(KEY, "split")


def stratified_kfold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = labelled_rows(table(spark, data_dir, "bank_train"))
    return stratified_kfold(clean, TARGET, KEY, 2, FOLD_SEED).select(KEY, TARGET, "fold")


def sample_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_exact(table(spark, data_dir, "bank_test").distinct(), 20000, KEY, SEED)


def splits_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits partitioned by split and read them back with the declared schema."""
    rows = ensure_splits(spark, data_dir)
    out = job_dir(spark, data_dir, "splits_roundtrip")
    cols = [KEY, "split"] + FEATURES + ["many_no", TARGET]
    write_table(rows.select(*cols), out, ["split"])
    fields = {f.name: f for f in client_schema(True).fields}
    schema = T.StructType([fields[c] if c in fields else
                           T.StructField(c, T.IntegerType() if c == "many_no" else T.StringType())
                           for c in cols])
    return spark.read.schema(schema).parquet(out).select(*cols)


def attach_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split features read back, joined to the train-split labels by id (full outer)."""
    from driftwood.operators.features import attach_labels

    back = splits_roundtrip(spark, data_dir).where(F.col("split") == "train")
    feats = back.drop(TARGET, "split")
    labels = ensure_splits(spark, data_dir).where(F.col("split") == "train").select(KEY, TARGET)
    out = attach_labels(feats, labels)
    return out.select(KEY, *FEATURES, "many_no", TARGET)


# --- Target encoding and training ---------------------------------------------------------------


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold encodings for training rows, full-training encodings for test rows."""
    rows = ensure_splits(spark, data_dir)
    work = job_dir(spark, data_dir, "target_encode")
    train = materialize(spark, stratified_kfold(rows.where(F.col("split") == "train"), TARGET, KEY, 2, FOLD_SEED),
                        f"{work}/train_folds")
    test = rows.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    stats = materialize(spark, target_statistics_of(train, FEATURES, "fold"), f"{work}/stats")
    prior = train.agg(F.avg(TARGET)).first()[0]
    enc_train = md.encode(train, stats, FEATURES, prior, fold="fold")
    enc_test = md.encode(test, stats, FEATURES, prior)
    cols = [KEY, "split", F.col("fold").cast("int").alias("fold")] + [F.col(f).cast("double").alias(f)
                                                                     for f in FEATURES]
    return enc_train.select(*cols).unionByName(enc_test.select(*cols))


def target_statistics_of(train: DataFrame, features: list[str], fold: str | None) -> DataFrame:
    return md.target_statistics(train, features, TARGET, fold)


def encode_training_rows(spark: SparkSession, rows: DataFrame, features: list[str], work: str,
                         numeric: list[str] | None = None) -> tuple[DataFrame, DataFrame, float]:
    """``(encoded rows, target statistics, share of label 1)``: each row is encoded from the half of the rows that it isn't in.

    The encoded features end in ``__enc``; those named in ``numeric`` stay numbers.
    """
    rows = materialize(spark, stratified_kfold(rows, TARGET, KEY, 2, FOLD_SEED), f"{work}/fit_rows")
    categories = [f for f in features if f not in (numeric or [])]
    stats = materialize(spark, md.target_statistics(rows, categories, TARGET, "fold"), f"{work}/oof_stats")
    prior = float(rows.agg(F.avg(TARGET)).first()[0])
    encoded = md.encode(rows, stats, features, prior, fold="fold", suffix="__enc", numeric=numeric)
    encoded = encoded.select(KEY, TARGET, *[f + "__enc" for f in features])
    return materialize(spark, encoded, f"{work}/encoded_fit"), stats, prior


def train_model(spark: SparkSession, train_rows: DataFrame, model_path: str, features: list[str] | None = None,
                seed: int = SEED, eval_share: float = 0.2, work: str | None = None, numeric: list[str] | None = None) -> dict:
    """Fit the classifier on a training split and save it with its best prefix.

    An evaluation set is held out (stratified, seeded); the rest is encoded out of fold and fitted.
    With an ``eval_share`` of 0 all rows are fitted, and the prefix is chosen on them.
    Features named in ``numeric`` stay numbers, all others are encoded.
    Returns the summary row as a dict.
    """
    features = features or MODEL_FEATURES
    work = work or model_path + "_work"
    if eval_share:
        train_rows = stratified_split(train_rows, TARGET, KEY, eval_share, seed + 1)
    # Folds, statistics and evaluation all read the rows: store them once, with the choice of evaluation rows.
    train_rows = eval_rows = materialize(spark, train_rows, f"{work}/rows")
    if eval_share:
        train_rows, eval_rows = (train_rows.where(F.col("split") == s).drop("split") for s in ("train", "test"))
    enc_fit, oof_stats, prior = encode_training_rows(spark, train_rows, features, work, numeric)
    sizes = md.vocabulary_sizes(oof_stats)
    enc_cols = [f + "__enc" for f in features]
    model = md.fit_classifier(enc_fit, enc_cols, TARGET, seed)
    full_stats = oof_stats.drop("own")
    enc_eval = md.encode(eval_rows, full_stats, features, prior, suffix="__enc", numeric=numeric)
    best, curve = md.best_prefix(model, enc_eval.select(KEY, TARGET, *enc_cols), enc_cols, TARGET, KEY)
    n_fit, n_eval = enc_fit.count(), eval_rows.count()
    meta = {"features": features, "numeric": numeric or [], "best_trees": best, "trees_fitted": len(model.trees), "prior": prior,
            "vocabulary": sizes, "eval_auc_per_prefix": curve, "n_train_rows": n_fit, "n_eval_rows": n_eval}
    md.save_model(spark, model_path, model, full_stats, meta)
    return {"trees_fitted": len(model.trees), "best_trees": best, "eval_roc_auc": dict(curve)[best],
            "n_train_rows": n_fit, "n_eval_rows": n_eval}


def model_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "training", input_version(table(spark, data_dir, "bank_train")), "model")


def model_saved(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/meta/_SUCCESS")


TRAIN_SCHEMA = "trees_fitted int, best_trees int, eval_roc_auc double, n_train_rows bigint, n_eval_rows bigint"


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ensure_splits(spark, data_dir).where(F.col("split") == "train").drop("split")
    path = model_dir(spark, data_dir)
    s = train_model(spark, rows, path)
    return spark.createDataFrame([tuple(s[k] for k in ("trees_fitted", "best_trees", "eval_roc_auc",
                                                        "n_train_rows", "n_eval_rows"))], TRAIN_SCHEMA)


def numeric_feature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation AUC with numbers kept as numbers, against the saved model, for which every feature is a category.

    Both are fitted and evaluated on the same rows. The new model is saved beside the other one, which stays as it is.
    """
    saved = ensure_model(spark, data_dir).meta
    known = {**saved, "eval_roc_auc": dict(saved["eval_auc_per_prefix"])[saved["best_trees"]]}
    rows = ensure_splits(spark, data_dir).where(F.col("split") == "train").drop("split")
    kept = train_model(spark, rows, f"{model_dir(spark, data_dir)}_numeric", numeric=NUMERICAL)
    fields = TRAIN_SCHEMA.replace("eval_roc_auc double", "eval_roc_auc double, auc_gain double")
    return spark.createDataFrame(
        [(name, m["trees_fitted"], m["best_trees"], m["eval_roc_auc"], m["eval_roc_auc"] - known["eval_roc_auc"], m["n_train_rows"], m["n_eval_rows"])
         for name, m in (("all_categorical", known), ("numeric_kept", kept))], f"encoding string, {fields}")


def ensure_model(spark: SparkSession, data_dir: str) -> md.SavedModel:
    """The classifier trained on ``bank_train``'s train split, trained on first use."""
    path = model_dir(spark, data_dir)
    if not model_saved(spark, path):
        train_classifier_job(spark, data_dir)
    return md.SavedModel(spark, path)


def load_model(spark: SparkSession, path: str) -> md.SavedModel:
    if not model_saved(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    return md.SavedModel(spark, path)


# --- Scoring and validation -------------------------------------------------------------------


def score_clients(model: md.SavedModel, clients: DataFrame) -> DataFrame:
    """``(id, score, prediction)`` for distinct client rows (``many_no`` derived here)."""
    d = add_flag_score(clients.distinct())
    return model.score(d).select(KEY, "score", "prediction")


def score_unlabelled_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of ``bank_test``; fails when no model of the current training rows is saved."""
    model = load_model(spark, model_dir(spark, data_dir))
    out = job_dir(spark, data_dir, "predictions")
    write_table(score_clients(model, table(spark, data_dir, "bank_test")), out)
    return spark.read.parquet(out)


def feature_importance_table(spark: SparkSession, model: md.SavedModel, k: int = 15) -> DataFrame:
    imp = md.feature_importance(spark, model)
    names = spark.createDataFrame(list(enumerate(model.features)), "f int, feature string")
    allf = names.join(imp, "f", "left").select("feature", F.coalesce(F.col("g"), F.lit(0.0)).alias("g"))
    total = allf.agg(F.sum("g").alias("_t"))
    scaled = allf.crossJoin(total).select("feature", (F.lit(100.0) * F.col("g") / F.col("_t")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return scaled.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("rank", "feature", "importance")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_importance_table(spark, ensure_model(spark, data_dir))


def shap_rows(spark: SparkSession, model: md.SavedModel, rows: DataFrame) -> DataFrame:
    """Per-row, per-feature SHAP values of the log-odds: ``(id, feature, shap, base)``."""
    nodes = md.tree_nodes(spark, model.path, model.best)
    trees = {int(t): g.reset_index(drop=True) for t, g in nodes.groupby("treeID")}
    weights = list(model.model.treeWeights)
    feats = model.features
    enc = md.encode(rows, model.stats, feats, model.prior, suffix="__enc")
    enc = enc.select(KEY, *[F.col(f + "__enc").alias(f"x{i}") for i, f in enumerate(feats)])

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[[f"x{i}" for i in range(len(feats))]].to_numpy(dtype=float)
            phi, base = md.shap_values(trees, weights, x, len(feats))
            yield pd.DataFrame({
                KEY: np.repeat(pdf[KEY].to_numpy(), len(feats)),
                "feature": np.tile(np.array(feats, dtype=object), len(pdf)),
                "shap": phi.reshape(-1),
                "base": base,
            })

    return enc.mapInPandas(run, f"{KEY} bigint, feature string, shap double, base double")


def shap_summary_table(spark: SparkSession, model: md.SavedModel, test_rows: DataFrame, out: str,
                       size: int = 20000, k: int = 15) -> DataFrame:
    sample = sample_exact(test_rows, size, KEY, SEED, "shap")
    write_table(shap_rows(spark, model, sample), f"{out}/shap_values")
    vals = spark.read.parquet(f"{out}/shap_values")
    mean = vals.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return mean.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("rank", "feature", "mean_abs_shap")


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    model = ensure_model(spark, data_dir)
    test_rows = ensure_splits(spark, data_dir).where(F.col("split") == "test").drop("split")
    return shap_summary_table(spark, model, test_rows, job_dir(spark, data_dir, "shap"))


def validate(spark: SparkSession, model_path: str, test_rows: DataFrame, gates: DataFrame, out: str) -> DataFrame:
    """Score the test split, write scores and reports, and return ``(metric, value)`` rows with the
    gate verdict as data (``passed`` 1 or 0)."""
    model = load_model(spark, model_path)
    scored = model.score(test_rows).select(KEY, F.col(TARGET).alias("label"), "score", "prediction")
    write_table(scored, f"{out}/test_scores")
    scored = spark.read.parquet(f"{out}/test_scores")
    c = ev.confusion_counts(scored).select("*", *ev.prf_columns()[:4])
    auc = ev.roc_auc(scored).select("roc_auc")
    ap = ev.average_precision(scored).select("average_precision")
    m = c.crossJoin(auc).crossJoin(ap)
    names = ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted", "roc_auc", "average_precision"]
    metrics = m.select(F.explode(F.array(
        *[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value")) for k in names],
        F.struct(F.lit("n_test").alias("metric"), F.col("n").cast("double").alias("value")))).alias("r")).select("r.*")
    verdict = ev.gate(metrics.withColumnRenamed("value", "observed"),
                      gates.where(F.col("gate") == "model_promotion"))
    passed = verdict.agg(F.max(F.col("passed").cast("double")).alias("value")) \
        .select(F.lit("passed").alias("metric"), F.coalesce("value", F.lit(1.0)).alias("value"))
    result = metrics.unionByName(passed)
    write_table(result, f"{out}/metrics")
    write_table(ev.confusion_matrix(scored), f"{out}/confusion_matrix")
    write_table(ev.roc_curve(scored), f"{out}/roc_curve")
    write_table(ev.pr_curve(scored), f"{out}/pr_curve")
    write_table(feature_importance_table(spark, model), f"{out}/feature_importance")
    write_table(shap_summary_table(spark, model, test_rows, out), f"{out}/shap_summary")
    return spark.read.parquet(f"{out}/metrics")


def validate_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and gate verdict of the saved model; fails when there is none."""
    path = model_dir(spark, data_dir)
    if not model_saved(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    test_rows = ensure_splits(spark, data_dir).where(F.col("split") == "test").drop("split")
    return validate(spark, path, test_rows, table(spark, data_dir, "gate_thresholds"),
                    job_dir(spark, data_dir, "validation"))


# --- Cross-validation ---------------------------------------------------------------------------


def cross_validate(spark: SparkSession, labelled: DataFrame, unlabelled: DataFrame, out: str, k: int = 2,
                   seed: int = FOLD_SEED) -> DataFrame:
    """One model per fold, trained on the other folds; AUC per fold with mean and population std.
    Writes fold-averaged probabilities for the distinct unlabelled ids."""
    rows = add_flag_score(labelled)
    folds = materialize(spark, stratified_kfold(rows, TARGET, KEY, k, seed).withColumnRenamed("fold", "cv_fold"),
                        f"{out}/folds")
    scored, summary = [], []
    for f in range(k):
        path = f"{out}/model_{f}"
        train_model(spark, folds.where(F.col("cv_fold") != f).drop("cv_fold"), path, eval_share=0)
        model = load_model(spark, path)
        part = folds.where(F.col("cv_fold") == f)
        s = model.score(part.drop("cv_fold"), n_trees=model.meta["trees_fitted"])
        scored.append(s.select(F.lit(f).alias("fold"), F.col(TARGET).alias("label"), "score",
                               F.lit(0).alias("prediction")))
    allf = scored[0]
    for s in scored[1:]:
        allf = allf.unionByName(s)
    auc = ev.roc_auc(allf, ["fold"])
    stats = auc.agg(F.avg("roc_auc").alias("mean_roc_auc"), F.stddev_pop("roc_auc").alias("std_roc_auc"))
    result = auc.crossJoin(stats).select(F.col("fold").cast("int"), F.col("n").alias("n_rows"), "positives",
                                         "roc_auc", "mean_roc_auc", "std_roc_auc")
    write_table(result, f"{out}/fold_metrics")
    write_table(ensemble_scores(spark, [f"{out}/model_{f}" for f in range(k)], unlabelled), f"{out}/ensemble")
    return spark.read.parquet(f"{out}/fold_metrics")


def ensemble_scores(spark: SparkSession, model_paths: list[str], clients: DataFrame) -> DataFrame:
    """Mean probability of several saved models per distinct client id."""
    d = add_flag_score(clients.distinct())
    total = None
    for i, p in enumerate(model_paths):
        m = load_model(spark, p)
        s = m.score(d, n_trees=m.meta["trees_fitted"]).select(KEY, F.col("score").alias(f"_s{i}"))
        total = s if total is None else total.join(s, KEY)
    mean = sum(F.col(f"_s{i}") for i in range(len(model_paths))) / F.lit(float(len(model_paths)))
    return total.select(KEY, mean.alias("score"), (mean >= 0.5).cast("int").alias("prediction"))


def cv_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "cross_validation", input_version(table(spark, data_dir, "bank_train")))


def cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = labelled_rows(table(spark, data_dir, "bank_train"))
    return cross_validate(spark, clean, table(spark, data_dir, "bank_test"), cv_dir(spark, data_dir))


def fold_ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    out = cv_dir(spark, data_dir)
    if not all(model_saved(spark, f"{out}/model_{f}") for f in range(2)):
        cross_validation_job(spark, data_dir)
    return ensemble_scores(spark, [f"{out}/model_{f}" for f in range(2)], table(spark, data_dir, "bank_test"))


def model_robustness(spark: SparkSession, model: md.SavedModel, baseline: DataFrame, scenarios: DataFrame,
                     names: list[str], out: str) -> DataFrame:
    """AUC and accuracy of the model on the baseline and each scenario table, and the AUC drop.

    All tables are scored together, once, and the scores stored under ``out``."""
    scenarios = scenarios.withColumn("scenario", F.col("scenario").cast("string")).where(F.col("scenario").isin(names))
    rows = baseline.withColumn("scenario", F.lit("baseline")).unionByName(scenarios, allowMissingColumns=True)
    rows = add_flag_score(rows).where(F.col(TARGET).isNotNull()).withColumn("label", (F.col(TARGET) > 0.5).cast("int"))
    allrows = materialize(spark, model.score(rows).select("scenario", "label", "score", "prediction"), f"{out}/scores")
    auc = ev.roc_auc(allrows, ["scenario"])
    acc = allrows.groupBy("scenario").agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))
                                          .alias("accuracy"))
    m = auc.join(acc, "scenario")
    base = m.where(F.col("scenario") == "baseline").select(F.col("roc_auc").alias("_b"))
    return m.crossJoin(base).select("scenario", "n", "roc_auc", "accuracy",
                                    (F.col("_b") - F.col("roc_auc")).alias("auc_drop"))


def model_robustness_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    from driftwood.plans.perturbation import build_scenarios

    model = ensure_model(spark, data_dir)
    rows, _, valid, base = build_scenarios(spark, data_dir)
    out = job_dir(spark, data_dir, "robustness")
    write_table(rows, f"{out}/scenarios", ["scenario"])
    rows = spark.read.parquet(f"{out}/scenarios")
    return model_robustness(spark, model, base, rows, valid, out)
