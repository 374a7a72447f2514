"""Reading the named tables of a data folder and the shared views derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.records import current_records, labelled_scores, unique_key_rows


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bank_train`` with verbatim repeats once and conflicting ids left out."""
    return unique_key_rows(table(spark, data_dir, "bank_train"))


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contact records: the latest delivered version of each record."""
    return current_records(table(spark, data_dir, "monitoring_batches"))


def champion_scored(spark: SparkSession, data_dir: str, model_name: str = "champion") -> DataFrame:
    return labelled_scores(table(spark, data_dir, "score_log"), table(spark, data_dir, "monitoring_batches"),
                           model_name)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
