"""Streaming jobs run to completion over the delivered records (``availableNow`` trigger).

The delivery table is read as a file stream with its declared schema; outputs and checkpoints
live under the job folder on shared storage, so rerunning the job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.plans.training import ensure_model
from driftwood.sources.storage import job_dir
from driftwood.streaming import deliveries as dv


def _source(data_dir: str) -> str:
    """The delivery table, a file or a folder of part files: file streams take a single file only as a pattern."""
    return data_dir.rstrip("/") + "/monitoring_batches.parque[t]"


def upsert_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, data_dir, "stream_current_records")
    dv.merge_current_records(spark, _source(data_dir), f"{out}/table", f"{out}/checkpoint")
    return dv.current_table(spark, f"{out}/table")


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, data_dir, "stream_quality_counts")
    dv.quality_counts_stream(spark, _source(data_dir), out, f"{out}/checkpoint")
    return dv.quality_counts_table(spark, out)


def streaming_score_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model = ensure_model(spark, data_dir)
    out = job_dir(spark, data_dir, "stream_scores")
    dv.score_stream(spark, _source(data_dir), model, out, f"{out}/checkpoint")
    return dv.predictions_table(spark, out)


def hourly_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly seven-day drift checks of delivered records against the training baseline."""
    from driftwood.plans.monitoring import _roles, drift_thresholds
    from driftwood.plans.tables import table
    from driftwood.streaming import hourly

    out = job_dir(spark, data_dir, "stream_hourly_drift")
    dist, p = drift_thresholds(spark, data_dir)
    hourly.hourly_drift_stream(spark, table(spark, data_dir, "bank_train"), _source(data_dir), out,
                               f"{out}/checkpoint", _roles("all"), dist, p)
    return hourly.hourly_checks_table(spark, out)
