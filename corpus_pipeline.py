"""From raw documents to training sequences: toxic and poor texts go, boilerplate lines and near copies go,
and what is left is packed.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import jobs, lines, minhash, packing, quality, toxicity
from driftwood.sources.storage import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return toxicity.filter_toxic(docs, jobs.toxicity_model(spark, data_dir))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than bad text."""
    return quality.filter_quality(docs, quality.fit_quality(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that at least ten sources carry."""
    return lines.remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, one without an id only if no other has one.

    Rows that repeat an id count as one document.
    """
    # Ids are not negative, and those made up for rows without one are taken from the far end.
    known = F.coalesce("doc_id", F.lit(2 ** 62) + F.abs(F.xxhash64("text", "source") % 2 ** 61))
    kept = minhash.near_duplicates(docs.select(known.alias("_known"), "text"), "_known").where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept.hint("shuffle_hash"), known == F.col("_kept"), "left_semi")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each remaining document's place in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
