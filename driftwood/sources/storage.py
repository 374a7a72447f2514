"""Committed-table helpers on the shared file system.

A table counts as present only once its write has committed (Spark writes ``_SUCCESS`` at job
commit), so a job stopped mid-write leaves nothing visible and a rerun rebuilds the same rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return d.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job over the tables in ``data_dir``, under the shared root."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_root(spark), "driftwood", tag, *parts])


def input_version(df: DataFrame) -> str:
    """Identity of the files a table is read from; it changes when one is added, removed or rewritten."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha1(f"{found['n']}:{found['h']}".encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _looks_written_by_spark(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is absent or holds only what a Spark table write leaves behind (part
    files, partition folders, markers), so replacing it cannot remove anything else."""
    names = list_names(spark, path)
    return all(n.startswith(("_", ".", "part-")) or "=" in n or n.startswith("run-") for n in names)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write (replacing an earlier write of the same table, or uncommitted leftovers) and commit.

    A folder holding anything but a table written by Spark is never replaced.
    """
    if not _looks_written_by_spark(df.sparkSession, path):
        raise FileExistsError(f"{path} holds files that are not a table written by this library; not replacing it")
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_once(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` unless a committed table is already at ``path``; True when written."""
    if committed(spark, path):
        return False
    write_table(df, path, partition_by)
    return True


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    if not committed(spark, path):
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``path`` and read it back: cuts the lineage, so later stages read the
    stored rows instead of recomputing them, and a lost executor costs one stage, not the job.

    Each call writes a folder of its own, so a table still being read is never overwritten.
    """
    target = f"{path.rstrip('/')}/run-{uuid.uuid4().hex[:16]}"
    write_table(df, target)
    return spark.read.parquet(target)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files matching a glob pattern (a directory listing, no data read)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []) if s.isFile())
