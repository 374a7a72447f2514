"""Streaming jobs over delivered contact records.

Deliveries are read as a file stream with the declared schema. Each job writes through
``foreachBatch`` into an epoch-keyed log: micro-batch ``n`` always writes (and on replay
overwrites) ``log/epoch=n``, so a restart after a stop re-runs the unfinished epoch without adding
rows twice, and the checkpoint records which epochs are done. Results are reductions of the log
that do not depend on the order in which epochs arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.operators.records import current_records
from driftwood.schema import FEATURES, TARGET, delivery_schema
from driftwood.sources.keyed import merge_keyed, read_keyed
from driftwood.sources.storage import list_names, write_table

QUALITY_COLUMNS = FEATURES + [TARGET]


def read_deliveries(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                    pattern: str | None = None) -> DataFrame:
    """The delivery files in folder ``source`` (optionally those matching ``pattern``) as a stream,
    with the declared schema."""
    r = spark.readStream.schema(delivery_schema())
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(source)


def _epoch_path(base: str, epoch: int) -> str:
    return f"{base}/epoch={epoch:012d}"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_log(spark: SparkSession, base: str) -> DataFrame | None:
    """All committed epochs of a log (``None`` before the first one)."""
    if not [n for n in list_names(spark, base) if n.startswith("epoch=")]:
        return None
    return spark.read.parquet(base)


# --- Current records ---------------------------------------------------------------------------


def merge_current_records(spark: SparkSession, source: str, table: str, checkpoint: str,
                          available_now: bool = True, pattern: str | None = None):
    """Merge deliveries into a current-records table keyed by ``record_id``.

    Each epoch rewrites only the buckets of the records it brings. The latest row of a record is the
    same whatever the number and order of increments, so a replayed epoch changes nothing.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        merge_keyed(batch, table, "record_id", current_records)

    return _run(read_deliveries(spark, source, pattern=pattern), handle, checkpoint, available_now)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, delivery_schema())


# --- Quality counts per delivery batch -----------------------------------------------------------


def batch_quality(rows: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Counts per ``batch_id`` over ``rows``; ``first_seen`` is ``(record_id, first_received)``
    over every delivery seen so far."""
    hour = 3_600_000_000
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > hour
    j = rows.join(first_seen, "record_id", "left")
    update = F.col("y").isNotNull() & (F.col("first_received") < F.col("received_at"))
    nulls = F.aggregate(F.array(*[F.col(c).isNull().cast("long") for c in QUALITY_COLUMNS]),
                        F.lit(0).cast("long"), lambda a, x: a + x)
    base = j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.count_if(update).alias("label_updates"), F.sum(nulls).alias("missing_cells"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    distinct = rows.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct"))
    out = base.join(distinct, "batch_id")
    return out.select("batch_id", F.col("rows").cast("long"), (F.col("rows") - F.col("_distinct")).cast("long")
                      .alias("duplicate_rows"), F.col("late_rows").cast("long"),
                      F.col("label_updates").cast("long"), F.col("missing_cells").cast("long"),
                      "first_received", "last_received")


def quality_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                          pattern: str | None = None):
    """Per delivery batch: rows, redeliveries, late rows, outcome updates, missing cells.

    Every epoch logs its raw rows, then recounts only the batches it touched, and the batches of
    records it touched (a late earlier row can turn a later row into an outcome update), from the
    logged rows. The counts table keeps the newest count of each batch.
    """
    raw_log, count_log = f"{out}/deliveries", f"{out}/counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        write_table(batch, _epoch_path(raw_log, epoch))
        seen = spark.read.parquet(raw_log)
        touched = batch.select("record_id").distinct()
        batches = seen.join(touched, "record_id", "left_semi").select("batch_id") \
            .unionByName(batch.select("batch_id")).distinct()
        rows = seen.join(batches, "batch_id", "left_semi").drop("epoch")
        first = seen.join(rows.select("record_id").distinct(), "record_id", "left_semi") \
            .groupBy("record_id").agg(F.min("received_at").alias("first_received"))
        write_table(batch_quality(rows, first).withColumn("computed_epoch", F.lit(epoch)),
                    _epoch_path(count_log, epoch))

    return _run(read_deliveries(spark, source, pattern=pattern), handle, checkpoint, available_now)


def quality_counts_table(spark: SparkSession, out: str) -> DataFrame:
    log = read_log(spark, f"{out}/counts")
    w = Window.partitionBy("batch_id").orderBy(F.col("computed_epoch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "computed_epoch", "epoch")


# --- Scoring each record once ------------------------------------------------------------------


def score_stream(spark: SparkSession, source: str, model, out: str, checkpoint: str, available_now: bool = True,
                 pattern: str | None = None):
    """Score every new ``record_id`` once, on its first delivered row, with a saved model.

    A record already in the predictions log (from an earlier epoch) is skipped; a replayed epoch
    overwrites its own log entry, so restarts add no rows.
    """
    from driftwood.operators.features import add_flag_score

    log = f"{out}/predictions"

    def handle(batch: DataFrame, epoch: int) -> None:
        w = Window.partitionBy("record_id").orderBy(F.col("received_at").asc())
        first = batch.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
        done = read_log(spark, log)
        if done is not None:
            done = done.where(F.col("epoch") != epoch).select("record_id")
            first = first.join(done, "record_id", "left_anti")
        scored = model.score(add_flag_score(first.withColumnRenamed("record_id", "id"))).withColumnRenamed(
            "id", "record_id")
        write_table(scored.select("record_id", "event_time", "batch_id", "score", "prediction"),
                    _epoch_path(log, epoch))

    return _run(read_deliveries(spark, source, pattern=pattern), handle, checkpoint, available_now)


def predictions_table(spark: SparkSession, out: str) -> DataFrame:
    log = read_log(spark, f"{out}/predictions")
    return log.drop("epoch")
