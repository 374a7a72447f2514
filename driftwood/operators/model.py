"""Target encoding, boosted-tree training, scoring and attributions with MLlib.

Every feature is treated as a category (its value as text, null as ``'missing'``) and replaced by a
smoothed subscription rate of its value, ``(positives + a prior) / (count + a)``. Training rows are
encoded out of fold; scored rows use all training rows. The statistics are one aggregate over
stacked ``(feature, value)`` rows; each feature's part of it is joined back by value.

The classifier is MLlib's ``GBTClassifier``. After fitting, the evaluation AUC of every prefix of
trees is measured from per-tree predictions (each tree transform runs in the JVM) and the best
prefix is kept; scoring, importances and SHAP values all use that prefix.
"""

from __future__ import annotations

import json
import math
import uuid

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.operators.evaluate import roc_auc
from driftwood.schema import MISSING

SMOOTHING = 1.0
#: Stands for a missing number: below all others, so that a tree can part it from them.
MISSING_NUMBER = -1e15
#: A feature with at most this many values has its rates sent to every task (some 20 MB); others are joined by shuffling the rows.
BROADCAST_VALUES = 200_000
#: Training rows of one task at most (about 200 MB once they are binned and cached).
FIT_ROWS = 500_000


def as_category(df: DataFrame, c: str) -> Column:
    """A feature value as text, null as ``'missing'``; whole-numbered doubles are written as integers
    so that a table stored with doubles encodes like one stored with integers."""
    x = F.col(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        text = F.when(x == F.floor(x), x.cast("long").cast("string")).otherwise(x.cast("string"))
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit(MISSING))


def target_statistics(train: DataFrame, features: list[str], label: str, fold: str | None = None) -> DataFrame:
    """``(feature, value, pos, cnt)`` over training rows; with ``fold`` also ``own``, the same two sums of each fold."""
    items = F.array(*[F.struct(F.lit(f).alias("feature"), as_category(train, f).alias("value")) for f in features])
    s = train.select(*([F.col(fold).alias("fold")] if fold else []), F.col(label).alias("_y"), F.explode(items).alias("kv"))
    s = s.groupBy("kv.feature", "kv.value", *(["fold"] if fold else [])).agg(
        F.sum("_y").cast("double").alias("pos"), F.count(F.lit(1)).cast("double").alias("cnt"))
    if not fold:
        return s
    own = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("pos", "cnt"))))
    return s.groupBy("feature", "value").agg(F.sum("pos").alias("pos"), F.sum("cnt").alias("cnt"), own.alias("own"))


def vocabulary_sizes(stats: DataFrame) -> dict[str, int]:
    """Distinct values per feature (one small row per feature)."""
    return {r["feature"]: int(r["count"]) for r in stats.groupBy("feature").count().collect()}


def encode(df: DataFrame, stats: DataFrame, features: list[str], prior: float, fold: str | None = None,
           a: float = SMOOTHING, suffix: str = "", numeric: list[str] | None = None) -> DataFrame:
    """Replace each feature by its smoothed rate, but keep the ``numeric`` ones as numbers; with ``fold``, statistics of the row's own fold
    are subtracted (out-of-fold). A value without counted rows gets the prior.

    Each feature's statistics are joined by value. The rows stay where they are unless a feature has very many values: a shuffle
    by a feature with few would also bring most rows into a few tasks.
    """
    out, sizes = df, vocabulary_sizes(stats)
    folds = [r[0] for r in stats.select(F.explode(F.map_keys("own"))).distinct().collect()] if fold else []

    def rate(pos: Column, cnt: Column) -> Column:
        return (pos + F.lit(a * prior)) / (cnt + F.lit(a))

    # Rates are worked out once per value, so that a row only looks up numbers.
    rates = [rate(F.col("pos"), F.col("cnt")).alias("_all")]
    for i, k in enumerate(folds):
        same = F.try_element_at("own", F.lit(k))
        pos, cnt = (F.col(c) - F.coalesce(same[c], F.lit(0.0)) for c in ("pos", "cnt"))
        rates.append(rate(pos, cnt).alias(f"_without{i}"))
    for f in numeric or []:
        out = out.withColumn(f + suffix, F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(MISSING_NUMBER)))
    for f in features:
        if f in (numeric or []):
            continue
        own = stats.where(F.col("feature") == f).select(F.col("value").alias("_v"), *rates)
        own = F.broadcast(own) if sizes.get(f, 0) <= BROADCAST_VALUES else own
        out = out.withColumn("_v", as_category(df, f)).join(own, "_v", "left")
        found = F.col("_all")
        for i, k in enumerate(folds):
            found = F.when(F.col(fold) == k, F.col(f"_without{i}")).otherwise(found)
        out = out.withColumn(f + suffix, F.coalesce(found, F.lit(float(prior)))).drop("_v", "_all", *[f"_without{i}" for i in range(len(folds))])
    return out


def tree_margins(model: GBTClassificationModel, df: DataFrame, n_trees: int, features_col: str = "features",
                 prefix: str = "_tree") -> DataFrame:
    """Adds ``<prefix><i>`` = weighted prediction of tree ``i`` for the first ``n_trees`` trees."""
    out = df
    weights = model.treeWeights
    for i, tree in enumerate(model.trees[:n_trees]):
        tree = tree.copy()
        tree.setFeaturesCol(features_col)
        tree.setPredictionCol(f"{prefix}{i}")
        out = tree.transform(out).withColumn(f"{prefix}{i}", F.col(f"{prefix}{i}") * F.lit(float(weights[i])))
    return out


def probability(margin: Column) -> Column:
    """MLlib's logistic link for boosted trees: ``1 / (1 + exp(-2 margin))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def prefix_scores(model: GBTClassificationModel, df: DataFrame, n_trees: int) -> DataFrame:
    """Adds ``score_<k>`` for every prefix of ``k`` = 1..n_trees trees."""
    out = tree_margins(model, df, n_trees)
    margin = None
    for k in range(n_trees):
        margin = F.col(f"_tree{k}") if margin is None else margin + F.col(f"_tree{k}")
        out = out.withColumn(f"score_{k + 1}", probability(margin))
    return out.drop(*[f"_tree{k}" for k in range(n_trees)])


def spread_rows(df: DataFrame, most: int) -> DataFrame:
    """``df`` itself, or dealt out evenly if one of its partitions has more than ``most`` rows.

    The number of partitions does not tell: of a large file's parts, one may hold all rows and the others none."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return df.repartition(-(-sum(sizes) // most)) if max(sizes, default=0) > most else df


def fit_classifier(train: DataFrame, features: list[str], label: str, seed: int = 42, max_iter: int = 5,
                   max_depth: int = 6, step: float = 0.1) -> GBTClassificationModel:
    # Encoded rows take so little room in files that one task would read millions of them.
    train = spread_rows(train.select(*features, label), FIT_ROWS)
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(train)
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=step, seed=seed, lossType="logistic")
    return gbt.fit(assembled.select("features", F.col(label).cast("double").alias(label)))


def best_prefix(model: GBTClassificationModel, eval_rows: DataFrame, features: list[str], label: str,
                key: str) -> tuple[int, list[tuple[int, float | None]]]:
    """``(best k, [(k, AUC)])``: the prefix with the highest evaluation AUC, ties to fewer trees."""
    n = len(model.trees)
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(eval_rows)
    scored = prefix_scores(model, assembled.select(key, label, "features"), n)
    long = scored.select(F.col(label).alias("label"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("trees"), F.col(f"score_{k}").alias("score")) for k in range(1, n + 1)])).alias("p"))
    long = long.select("label", "p.trees", "p.score", F.lit(0).alias("prediction"))
    aucs = {r["trees"]: r["roc_auc"] for r in roc_auc(long, ["trees"]).collect()}
    curve = [(k, aucs.get(k)) for k in range(1, n + 1)]
    best = max(curve, key=lambda kv: (kv[1] if kv[1] is not None else -1.0, -kv[0]))[0]
    return best, curve


class SavedModel:
    """A saved classifier: MLlib model, encoding statistics and metadata (best prefix, prior)."""

    def __init__(self, spark: SparkSession, path: str):
        path = path.rstrip("/")
        newest = spark.read.parquet(f"{path}/meta").orderBy(F.desc("saved_at"), "folder").first()
        self.path = f"{path}/{newest['folder']}"
        self.meta = json.loads(newest["meta"])
        self.model = GBTClassificationModel.load(f"{self.path}/gbt")
        self.stats = spark.read.parquet(f"{self.path}/encoding")
        self.features = self.meta["features"]
        self.best = int(self.meta["best_trees"])
        self.prior = float(self.meta["prior"])

    def encoded(self, df: DataFrame) -> DataFrame:
        enc = encode(df, self.stats, self.features, self.prior, suffix="__enc", numeric=self.meta.get("numeric"))
        cols = [f + "__enc" for f in self.features]
        return VectorAssembler(inputCols=cols, outputCol="features").transform(enc).drop(*cols)

    def score(self, df: DataFrame, n_trees: int | None = None) -> DataFrame:
        """Adds ``score`` (probability of class 1 with the best prefix) and ``prediction``."""
        k = n_trees or self.best
        s = prefix_scores(self.model, self.encoded(df), k)
        s = s.withColumn("score", F.col(f"score_{k}")).drop(*[f"score_{i}" for i in range(1, k + 1)], "features")
        return s.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))


def save_model(spark: SparkSession, path: str, model: GBTClassificationModel, stats: DataFrame, meta: dict) -> None:
    """Write the model to a folder of its own under ``path``, then log it as the current one.

    Until the log entry is committed, and if the job stops before, readers keep the model they had."""
    folder = f"model-{uuid.uuid4().hex}"
    model.write().save(f"{path}/{folder}/gbt")
    stats.write.parquet(f"{path}/{folder}/encoding")
    entry = spark.createDataFrame([(folder, json.dumps(meta))], "folder string, meta string")
    entry.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{path}/meta")


def tree_nodes(spark: SparkSession, model_path: str, n_trees: int) -> pd.DataFrame:
    """Nodes of the first ``n_trees`` trees (a few hundred rows) from the saved model."""
    d = spark.read.parquet(f"{model_path}/gbt/data").where(F.col("treeID") < n_trees)
    rows = d.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.gain",
                    "nodeData.leftChild", "nodeData.rightChild", F.col("nodeData.split.featureIndex").alias("feat"),
                    F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("thr"))
    return rows.toPandas()


def feature_importance(spark: SparkSession, model: SavedModel) -> pd.DataFrame:
    """Share of the total loss reduction (gain times node size) of all splits on each feature."""
    nodes = spark.read.parquet(f"{model.path}/gbt/data").where(F.col("treeID") < model.best)
    imp = nodes.where(F.col("nodeData.leftChild") >= 0).groupBy(F.col("nodeData.split.featureIndex").alias("f")) \
        .agg(F.sum(F.col("nodeData.gain") * F.col("nodeData.rawCount")).alias("g"))
    return imp


# --- Exact tree SHAP for path-dependent expectations -----------------------------------------
#
# For one tree, E[f(x) | x_S] is a sum over leaves of the leaf value times, along its path, the
# indicator that x follows the path for features in S and the cover ratio for the others. A leaf's
# term depends only on the (at most depth) distinct features on its path, so its Shapley values
# are a small sum over subsets of those features, computed here for a batch of rows at once with
# polynomial products.


def _leaf_paths(nodes: pd.DataFrame):
    by_id = {int(r.id): r for r in nodes.itertuples()}
    paths = []

    def walk(i, conds):
        r = by_id[i]
        if r.leftChild < 0:
            paths.append((float(r.prediction), conds))
            return
        left, right = by_id[int(r.leftChild)], by_id[int(r.rightChild)]
        f, t, cover = int(r.feat), float(r.thr), float(r.rawCount)
        walk(int(r.leftChild), conds + [(f, t, True, left.rawCount / cover if cover else 0.0)])
        walk(int(r.rightChild), conds + [(f, t, False, right.rawCount / cover if cover else 0.0)])

    walk(0, [])
    return paths


def tree_shap(nodes: pd.DataFrame, x: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """``(phi, expected)``: SHAP values (rows x features) and the expected value of one tree."""
    rows = x.shape[0]
    phi = np.zeros((rows, n_features))
    expected = 0.0
    for value, conds in _leaf_paths(nodes):
        feats = sorted({f for f, _, _, _ in conds})
        z = {f: 1.0 for f in feats}
        o = {f: np.ones(rows) for f in feats}
        for f, t, left, ratio in conds:
            z[f] *= ratio
            goes = x[:, f] <= t if left else x[:, f] > t
            o[f] = o[f] * goes
        expected += value * math.prod(z.values())
        m = len(feats)
        weights = np.array([math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)])
        for i in feats:
            poly = np.zeros((rows, m))
            poly[:, 0] = 1.0
            deg = 0
            for j in feats:
                if j == i:
                    continue
                nxt = poly * z[j]
                nxt[:, 1:deg + 2] += poly[:, 0:deg + 1] * o[j][:, None]
                poly = nxt
                deg += 1
            phi[:, i] += value * (o[i] - z[i]) * (poly @ weights)
    return phi, expected


def shap_values(trees: dict[int, pd.DataFrame], weights: list[float], x: np.ndarray, n_features: int,
                scale: float = 2.0) -> tuple[np.ndarray, float]:
    """SHAP values of the boosted margin times ``scale`` (2 gives MLlib's log-odds)."""
    total = np.zeros((x.shape[0], n_features))
    base = 0.0
    for t, nodes in trees.items():
        phi, e = tree_shap(nodes, x, n_features)
        total += weights[t] * phi
        base += weights[t] * e
    return scale * total, scale * base
