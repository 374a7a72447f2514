"""Record-level cleaning: deduplication, latest versions and labelled score rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.schema import KEY

CANARY_RECORD = 9000000000000000001


def drop_verbatim_repeats(df: DataFrame) -> DataFrame:
    """Keep one row of each group of identical rows (a hash aggregate, combined map-side)."""
    return df.distinct()


def unique_key_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Verbatim repeats once; keys that still repeat (conflicting versions) are left out."""
    d = df.distinct()
    single = d.groupBy(key).agg(F.count(F.lit(1)).alias("_versions")).where("_versions = 1").select(key)
    return d.join(single, key, "left_semi")


def conflicting_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keys that appear with more than one distinct row."""
    d = df.distinct()
    return d.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per key by ``order``; Spark limits each map task's rows per key before
    the shuffle (window group limit), so a hot key is reduced where it is read."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_records(deliveries: DataFrame) -> DataFrame:
    """One row per ``record_id``: its row with the greatest ``received_at``.

    Rows equal in ``(record_id, received_at)`` are verbatim copies, so which copy wins does
    not matter. The reduction is associative, so merging increments in any order gives the
    same table as one pass over everything.
    """
    return latest_per_key(deliveries, ["record_id"], [F.col("received_at").desc()])


def merge_current_records(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries into a current-records table keyed by ``record_id``."""
    if current is None:
        return current_records(deliveries)
    return current_records(current.unionByName(deliveries.select(*current.columns)))


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Latest successful score per ``(record_id, model_name)``; ties go to the larger ``score_id``."""
    ok = score_log.where(F.col("score").isNotNull())
    return latest_per_key(ok, ["record_id", "model_name"], [F.col("scored_at").desc(), F.col("score_id").desc()])


def labelled_scores(score_log: DataFrame, deliveries: DataFrame, model_name: str = "champion") -> DataFrame:
    """Latest scores of one model joined to the current records' labels, null labels dropped.

    Columns: ``record_id, event_time, label, score, prediction, model_version``.
    """
    latest = latest_scores(score_log).where(F.col("model_name") == model_name)
    labels = current_records(deliveries).where(F.col("y").isNotNull()).select("record_id", "event_time", "y")
    return latest.join(labels, "record_id").select(
        "record_id", "event_time", F.col("y").alias("label"), "score", "prediction", "model_version"
    )
