"""Jobs over the record log that unpack, label and summarise frames.

Each job takes the folder holding the log's tables and returns a DataFrame.
Jobs that must leave a table behind (a quarantine) write it under the
session's work folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.operators.projection import to_source_rows
from shardstream.operators.unpack import classify, distinct_kinds, unpack
from shardstream.session import run_dir
from shardstream.sources import tables


# Expected result in SQL (DuckDB): physical records in the source's five columns.
SOURCE_ROWS_SQL = """
SELECT data, streamName, partitionKey, sequenceNumber, approximateArrivalTimestamp FROM stream_records
"""


def unpack_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical record unpacked into user records; repeats repeat."""
    return unpack(tables.records(spark, folder))


def unpack_in_hash_range(spark: SparkSession, folder: str) -> DataFrame:
    """As unpack_records, dropping whole frames with an entry outside the shard's hash range."""
    return unpack(tables.records(spark, folder), tables.listing(spark, folder))


def classify_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct physical record: its kind, entry count and payload size."""
    kinds = distinct_kinds(tables.records(spark, folder))
    return kinds.select("streamName", "shardId", "sequenceNumber", "kind", "entries", "payload_bytes")


def bad_frames(records: DataFrame) -> DataFrame:
    """Distinct records that look packed but cannot be unpacked, with the reason and raw bytes."""
    kinds = classify(records, keep_data=True).filter(F.col("kind").isin("corrupt", "unparsable"))
    # Only bad frames reach the shuffle that drops repeated deliveries.
    return kinds.select("streamName", "shardId", "sequenceNumber", "reason", "data").dropDuplicates(
        ["streamName", "shardId", "sequenceNumber"]
    )


def quarantine_bad_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Write the frames that cannot be unpacked to a quarantine table and return it."""
    out = run_dir(spark, "quarantine_bad_frames")
    bad_frames(tables.records(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def summarize_frames(records: DataFrame) -> DataFrame:
    """Per stream and shard: plain rows, frames, bad frames, entries and packing density."""
    kinds = distinct_kinds(records)
    k = F.col("kind")
    return kinds.groupBy("streamName", "shardId").agg(
        F.count(F.when(k.isin("plain", "null"), 1)).alias("plain_rows"),
        F.count(F.when(k == "frame", 1)).alias("frames"),
        F.count(F.when(k.isin("corrupt", "unparsable"), 1)).alias("bad_frames"),
        F.coalesce(F.sum(F.when(k == "frame", F.col("entries"))), F.lit(0)).cast("bigint").alias("entries"),
        F.try_divide(F.sum(F.when(k == "frame", F.col("entries"))), F.count(F.when(k == "frame", 1))).alias(
            "mean_entries"
        ),
        F.max(F.when(k == "frame", F.col("entries"))).alias("max_entries"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"),
    )


def frame_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and shard: plain rows, frames, bad frames, entries and packing density."""
    return summarize_frames(tables.records(spark, folder))


def record_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Physical records in the source's fixed five-column schema."""
    return to_source_rows(tables.records(spark, folder))
