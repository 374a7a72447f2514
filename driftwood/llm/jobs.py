"""The operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``.

A folder holds one Parquet dataset per table: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import (bpe, interpolation, licenses, lines, minhash, packing, pivot_search, posting_lists, quality, sign_hashing,
                           toxicity)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A number below ``folds`` drawn from the id, the same wherever it is computed."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside fold 0 of 5."""
    labels = _read(spark, data_dir, "labels").where(_fold("doc_id", 5) != 0)
    return toxicity.fit_toxicity(toxicity.labelled_sample(_read(spark, data_dir, "documents"), labels, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels the model never saw."""
    scored = toxicity.score_toxicity(_read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether the corpus keeps it."""
    docs = _read(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs)).withColumn("kept", F.col("quality") >= 0.5)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the lines that at least ten sources carry."""
    return lines.remove_boilerplate(_read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return minhash.near_duplicates(_read(spark, data_dir, "documents"), shingle=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words, with near copies in different ones."""
    docs = _read(spark, data_dir, "documents").select("doc_id", F.lower("text").alias("text"), "source")
    groups = minhash.near_duplicates(docs).where("n_shingles > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("group"))
    grouped = docs.join(groups.hint("shuffle_hash"), F.col("doc_id").cast("long") == F.col("_id"), "left")
    # Blank texts have no group; equal ones form one.
    cluster = F.coalesce("group", F.xxhash64(F.coalesce("text", F.lit(""))))
    return packing.pack_documents(grouped.withColumn("cluster", cluster), cluster_col="cluster")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside fold 2 of 7."""
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    scored = interpolation.score_texts(_read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with SHA-256 digests of its ids and of the text decoded from them.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_documents(_read(spark, data_dir, "documents"), vocabulary)
    decoded = bpe.decode_documents(encoded, vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.find_licenses(_read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return posting_lists.nearest_neighbours(_read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def exact_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, without error, on components cut to 64ths."""
    return pivot_search.exact_neighbours(_read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return sign_hashing.near_duplicate_vectors(_read(spark, data_dir, "embeddings"))
