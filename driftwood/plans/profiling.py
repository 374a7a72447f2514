"""Profiling and feature jobs over the labelled clients table.

Each job takes the Spark session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import features as feat
from driftwood.operators import profile as prof
from driftwood.operators.validity import CLIENT_RULES, with_violations
from driftwood.plans.tables import table
from driftwood.schema import CATEGORICAL, FEATURES, NUMERICAL, STRING_CATEGORICAL, TARGET
from driftwood.sources.storage import job_dir, write_table

DESCRIBED = ["age", "balance", "day", "duration", "campaign", "pdays", "previous", "y"]


def flag_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """``many_no`` for every client row."""
    df = table(spark, data_dir, "bank_train")
    return feat.add_flag_score(df).select("id", "default", "housing", "loan", "many_no")


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription rate per ``many_no`` score."""
    df = feat.add_flag_score(table(spark, data_dir, "bank_train"))
    return prof.value_distribution(df, "many_no", TARGET).select("many_no", "y", "count", "share")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.dataset_summary(table(spark, data_dir, "bank_train"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_numeric(table(spark, data_dir, "bank_train"), DESCRIBED)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`describe_numeric` with quartiles within 0.1% of the count in rank."""
    return prof.describe_numeric(table(spark, data_dir, "bank_train"), DESCRIBED, approx_accuracy=10000)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_categories(table(spark, data_dir, "bank_train"), CATEGORICAL, 10)


def crosstab_row_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.crosstab_row_pct(table(spark, data_dir, "bank_train"), "job", "education")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.box_stats(table(spark, data_dir, "bank_train"), NUMERICAL, TARGET)


def faceted_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of age per class within the six most frequent jobs."""
    top = feat.filter_top_categories(table(spark, data_dir, "bank_train"), "job", 6)
    rows = top.where(F.col("y").isNotNull() & F.col("age").isNotNull())
    long = rows.select("job", "y", F.col("age").cast("double").alias("value"))
    return prof.box_stats_from_long(long, ["job", "y"])


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histogram_by_class(table(spark, data_dir, "bank_train"), NUMERICAL, TARGET)


def kde_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.kde_by_class(table(spark, data_dir, "bank_train"), NUMERICAL, TARGET, 200)


def violin_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.violin_by_class(table(spark, data_dir, "bank_train"), NUMERICAL, TARGET)


def cast_features_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.cast_features_string(table(spark, data_dir, "bank_train"), FEATURES)


def split_features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the feature table (all columns but ``y``) and returns the labels ``(id, y)``."""
    features, labels = feat.split_features_target(table(spark, data_dir, "bank_train"))
    write_table(features, job_dir(spark, data_dir, "split_features_target", "features"))
    return labels


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = feat.select_by_role(table(spark, data_dir, "bank_train"), table(spark, data_dir, "monitoring_batches"))
    rows = [(c, r, i) for i, (c, r) in enumerate(roles)]
    return spark.createDataFrame(rows, "column string, role string, position int")


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    base, cur = table(spark, data_dir, "bank_train"), table(spark, data_dir, "monitoring_batches")
    b, c = feat.align_columns(base, cur)
    ctypes = {f.name: f.dataType.simpleString() for f in c.schema.fields}
    rows = [(f.name, i, f.dataType.simpleString(), ctypes[f.name]) for i, f in enumerate(b.schema.fields)]
    return spark.createDataFrame(rows, "column string, position int, baseline_type string, current_type string")


def filter_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.filter_top_categories(table(spark, data_dir, "bank_train"), "job", 6)


def joint_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.joint_label_encode(table(spark, data_dir, "bank_train"),
                                   table(spark, data_dir, "monitoring_batches"), STRING_CATEGORICAL)


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values above 1% of rows in the score log's record ids and the deliveries' job and batch ids."""
    scores = table(spark, data_dir, "score_log")
    deliveries = table(spark, data_dir, "monitoring_batches")
    parts = [prof.heavy_hitters(scores, "record_id").withColumn("tbl", F.lit("score_log")),
             prof.heavy_hitters(deliveries, "job").withColumn("tbl", F.lit("monitoring_batches")),
             prof.heavy_hitters(deliveries, "batch_id").withColumn("tbl", F.lit("monitoring_batches"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tbl", "column", "value", "est_count")


def quarantine_invalid_clients(spark: SparkSession, data_dir: str, rules: dict[str, str] | None = None) -> DataFrame:
    """Ids and violated columns of the labelled clients that break a validity rule (``validity.CLIENT_RULES`` by default).

    All rows are written in one pass, valid ones under ``quarantined=false`` and the others under ``quarantined=true``.
    """
    checked = with_violations(table(spark, data_dir, "bank_train"), CLIENT_RULES if rules is None else rules)
    checked = checked.withColumn("quarantined", F.size("violations") > 0)
    out = job_dir(spark, data_dir, "checked_clients")
    write_table(checked, out, ["quarantined"])
    return spark.read.schema(checked.schema).parquet(out).where("quarantined").select("id", "violations")
