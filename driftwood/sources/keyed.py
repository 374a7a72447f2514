"""A table keyed by one column that is merged into, run by run.

Rows lie in buckets by a hash of their key. A merge writes only the buckets it touches, each to a new folder, and then a
version: the list of all buckets' folders. The newest committed version is the table, so a merge shows in one
step, and one that stops before leaves the table as it was. Older versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.sources.storage import committed, list_names

BUCKETS = 64


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [n for n in list_names(spark, f"{path}/versions") if committed(spark, f"{path}/versions/{n}")]


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each bucket in the newest version; empty before the first merge."""
    versions = _versions(spark, path)
    if not versions:
        return {}
    return {r["bucket"]: r["folder"] for r in spark.read.parquet(f"{path}/versions/{versions[-1]}").collect()}


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
    """The table, or only some of its buckets."""
    folders = [f"{path}/data/{f}" for b, f in sorted(bucket_folders(spark, path).items()) if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_keyed(rows: DataFrame, path: str, key: str, reduce: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS) -> None:
    """Merge ``rows`` into the table at ``path``. ``reduce`` leaves one row per key, the same for any order of merges.

    Merging the same rows again changes nothing. ``buckets`` must stay the same for a table; one run merges at a time.
    """
    spark, known = rows.sparkSession, bucket_folders(rows.sparkSession, path)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = [r[0] for r in rows.select(bucket).distinct().collect()]
    if not touched:
        return
    merged = reduce(rows.unionByName(read_keyed(spark, path, rows.schema, touched)))
    run = uuid.uuid4().hex
    merged.withColumn("bucket", bucket).repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(f"{path}/data/{run}")
    folders = known | {b: f"{run}/bucket={b}" for b in touched}
    # One more than the newest, also if a version was left unfinished.
    number = 1 + max((int(n) for n in list_names(spark, f"{path}/versions")), default=0)
    spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{path}/versions/{number:012d}")
