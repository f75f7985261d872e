"""What checkpointed queries had read over time: how far they were behind, and which batch read a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.operators.backlog import in_blocks, place, starts, unread
from shardstream.operators.joins import bounded
from shardstream.operators.offsets import parse_offset_docs
from shardstream.operators.positions import SHARD_KEY
from shardstream.operators.unpack import PHYSICAL_KEY
from shardstream.sources import tables

BATCH = ["checkpoint", "batchId"]
# Records that are matched together with the batches that read some of them.
TRACED_BLOCK = 128


def batch_starts(docs: DataFrame) -> DataFrame:
    """The well-formed offset documents, each with the stream that its checkpoint reads.

    That is the stream that most of its documents name; of equal ones, the first by name.
    """
    good = parse_offset_docs(docs.dropDuplicates(BATCH)).where("reason IS NULL")
    votes = good.groupBy("checkpoint", "metaStreamName").agg(F.count(F.lit(1)).alias("n"))
    streams = votes.groupBy("checkpoint").agg(F.min(F.struct(-F.col("n"), "metaStreamName"))["metaStreamName"].alias("streamName"))
    return good.join(streams, "checkpoint")


def lag_history(docs: DataFrame, records: DataFrame) -> DataFrame:
    """Per well-formed offset document, the records unread at ``writtenAt``."""
    batches = batch_starts(docs).withColumnRenamed("writtenAt", "batch_start")
    positions = batches.select(*BATCH, "streamName", F.col("batch_start").alias("until"), F.inline("members"))
    found = unread(records, positions, BATCH)
    age = F.expr("(unix_micros(batch_start) - unix_micros(oldest)) div 1000")
    return batches.join(found, BATCH, "left").select(
        *BATCH, "streamName", "batch_start", F.coalesce("n", F.lit(0).cast("long")).alias("unread_records"), F.col("oldest").alias("oldest_unread_arrival"), age.alias("age_ms")
    )


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every batch of every checkpoint: how many records were unread when it started, and the oldest one's age."""
    return lag_history(tables.offset_docs(spark, folder), tables.records(spark, folder))


def reading_spans(batches: DataFrame, log: DataFrame) -> DataFrame:
    """Per checkpoint and shard, the stretches of the log that one batch read: after ``after``, up to ``until``.

    The last batch that starts before a record read it. Where the next document is
    missing, a later batch may have. What the last document reaches is left out.
    """
    following = F.lead("batchId").over(Window.partitionBy("checkpoint").orderBy("batchId"))
    last = batches.select("checkpoint", F.col("batchId").alias("first_batch"), (following - 1).alias("last_batch"))
    shard = ["checkpoint", *SHARD_KEY]
    asked = starts(log, batches.select(*BATCH, "streamName", F.inline("members")))
    asked = asked.groupBy(*shard, "after").agg(F.max("batchId").alias("first_batch"))
    in_order = Window.partitionBy(*shard).orderBy("after")
    before = F.max("first_batch").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # A batch that starts where a later one has read changes nothing.
    steps = asked.withColumn("__before", before).where("__before IS NULL OR first_batch > __before").drop("__before")
    spans = steps.withColumn("until", F.lead("after").over(in_order))
    return spans.join(last, ["checkpoint", "first_batch"]).where("last_batch IS NOT NULL")


def reading_batches(docs: DataFrame, records: DataFrame) -> DataFrame:
    """Per checkpoint and physical record it has read, the batches that can have read it.

    The log is sorted once for all checkpoints. The stretches that their batches
    read are matched with its slices, then with blocks of these, and at last with the
    records, so that a row per checkpoint and record is only made for the result.
    """
    log = records.select(*PHYSICAL_KEY, F.col("approximateArrivalTimestamp").alias("arrival")).dropDuplicates(PHYSICAL_KEY)
    log = materialize_slices(log.withColumn("place", place("sequenceNumber", 1)))
    sliced = in_blocks(log, TRACED_BLOCK)
    spans = materialize_slices(reading_spans(batch_starts(docs), log))
    columns = spans.columns
    for part in (["slice"], ["slice", "block"]):
        ends = sliced.groupBy(*SHARD_KEY, *part).agg(F.min("place").alias("first"), F.max("place").alias("last"))
        met = spans.join(bounded(materialize_slices(ends)), [*SHARD_KEY, *part[:-1]])
        met = met.where((F.col("last") > F.col("after")) & (F.col("until").isNull() | (F.col("first") <= F.col("until"))))
        spans = materialize_slices(met.select(*columns, *part))
    read = (F.col("place") > F.col("after")) & (F.col("until").isNull() | (F.col("place") <= F.col("until")))
    found = sliced.join(spans, [*SHARD_KEY, "slice", "block"]).where(read)
    return found.select("checkpoint", *PHYSICAL_KEY, "first_batch", "last_batch")


def trace_records_to_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Which batch of each checkpointed query read each record."""
    return reading_batches(tables.offset_docs(spark, folder), tables.records(spark, folder))
