"""Why the classifier gave a client its score."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import model as md
from driftwood.operators.features import add_flag_score
from driftwood.plans.tables import table
from driftwood.plans.training import load_model, model_dir
from driftwood.schema import KEY
from driftwood.sources.storage import job_dir, write_table


def score_contributions(spark: SparkSession, model: md.SavedModel, clients: DataFrame) -> tuple[DataFrame, float]:
    """``(rows, base)``: per distinct client ``id, score`` and ``contributions``, an array of ``(feature, value, contribution)``.

    A contribution is the feature's exact Shapley value in the log-odds of the score. All of a client's contributions and
    ``base`` add up to these log-odds. Missing values and values unknown to the model are explained like any other.
    """
    nodes = md.tree_nodes(spark, model.path, model.best)
    trees = {int(t): g.reset_index(drop=True) for t, g in nodes.groupby("treeID")}
    weights, features = list(model.model.treeWeights), model.features
    base = md.shap_values(trees, weights, np.zeros((0, len(features))), len(features))[1]
    rows = add_flag_score(clients.distinct())
    rows = rows.withColumn("_values", F.array(*[md.as_category(rows, f) for f in features]))
    rows = md.prefix_scores(model.model, model.encoded(rows), model.best)
    rows = rows.select(KEY, F.col(f"score_{model.best}").alias("score"), "_values", vector_to_array("features").alias("_x"))

    def explain(batches):
        for batch in batches:
            if len(batch):
                shap, _ = md.shap_values(trees, weights, np.stack(batch["_x"]), len(features))
                yield pd.DataFrame({KEY: batch[KEY], "score": batch["score"], "_values": batch["_values"], "_shap": list(shap)})

    explained = rows.mapInPandas(explain, f"{KEY} bigint, score double, _values array<string>, _shap array<double>")
    parts = [F.struct(F.lit(f).alias("feature"), F.col("_values")[i].alias("value"), F.col("_shap")[i].alias("contribution"))
             for i, f in enumerate(features)]
    return explained.select(KEY, "score", F.array(*parts).alias("contributions")), base


def strongest_contributions(explained: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` features that move each client's score most, either way; equal ones (to nine decimals) go by name."""
    keyed = F.transform("contributions", lambda c: F.struct(
        (-F.round(F.abs(c["contribution"]), 9)).alias("order"), c["feature"].alias("feature"), c["value"].alias("value"),
        c["contribution"].alias("contribution")))
    first = explained.select(KEY, "score", F.posexplode(F.slice(F.array_sort(keyed), 1, k)).alias("_at", "c"))
    return first.select(KEY, (F.col("_at") + 1).alias("rank"), "c.feature", "c.value", "c.contribution", "score")


def explain_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that move each unlabelled client's score most; fails when no model is saved.

    All contributions are written to ``contributions``, the base value to ``base``.
    """
    model = load_model(spark, model_dir(spark, data_dir))
    out = job_dir(spark, data_dir, "explanations")
    explained, base = score_contributions(spark, model, table(spark, data_dir, "bank_test"))
    write_table(explained, f"{out}/contributions")
    write_table(spark.createDataFrame([(base,)], "base double"), f"{out}/base")
    return strongest_contributions(spark.read.parquet(f"{out}/contributions"))
