"""Packing jobs: frames per shard, round-trip checks, and size-bounded frames.

``pack_records`` packs each shard's user records of a stream into frames of
100. ``pack_round_trip`` packs any record log and proves the frames decode
back to the same (key, data) sequence. ``pack_by_size`` fills frames up to a
byte and entry limit, as a producer must before sending to the service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardstream.functions.frames import is_frame_candidate
from shardstream.functions.order import rank_within, seq_sort
from shardstream.operators.greedy import greedy_frames
from shardstream.operators.pack import encode_frames, pack_keyed
from shardstream.operators.positions import select_from
from shardstream.operators.unpack import unpack
from shardstream.session import run_dir
from shardstream.sources import tables


def pack_records(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry-ingest's user records packed per shard, in order, into frames of 100."""
    recs = tables.records(spark, folder).filter(F.col("streamName") == "telemetry-ingest")
    # Repeated deliveries are dropped inside the packing join, not before it.
    rows = unpack(recs).filter(F.col("data").isNotNull() & F.col("partitionKey").isNotNull())
    order = [*seq_sort("sequenceNumber"), F.col("subSequenceNumber").asc_nulls_first()]
    key = ["streamName", "shardId", "sequenceNumber", "subSequenceNumber"]
    frames = pack_keyed(rows, ["streamName", "shardId"], order, key, 100)
    return frames.select("streamName", "shardId", "frame_index", "partitionKey", "entries", "data")


def event_type_counts(log: DataFrame) -> DataFrame:
    """Read a log of ``id;event_type;props`` payloads from the oldest record and count by event type.

    The event type is the text between the first and second ';' (everything
    after the first ';' when there is no second, '' when there is none).
    """
    rows = unpack(select_from(log, "trim_horizon"))
    text = F.col("data").cast("string")
    parts = F.split(text, ";", 3)
    event_type = F.when(F.size(parts) >= 2, parts[1]).otherwise(F.lit(""))
    return rows.groupBy(event_type.alias("event_type")).agg(F.count(F.lit(1)).alias("count"))


def pack_round_trip(spark: SparkSession, log: DataFrame, per_frame: int) -> DataFrame:
    """Pack each shard of ``log`` into frames of ``per_frame`` and check they decode back.

    Per shard: frames, entries, and roundtrip_ok, which holds when every
    frame's digest holds and unpacking the frames in order gives exactly the
    shard's (partitionKey, data) pairs in order.
    """
    out = run_dir(spark, "pack_round_trip")
    cols = log.select("shardId", "sequenceNumber", "partitionKey", "data")
    ranked = rank_within(cols, ["shardId"], seq_sort("sequenceNumber"), "pos")
    ranked.write.parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    framed = ranked.withColumn("frame_index", F.floor((F.col("pos") - 1) / per_frame).cast("bigint")).withColumn(
        "__i", ((F.col("pos") - 1) % per_frame).cast("int")
    )
    entries = framed.select("shardId", "frame_index", "__i", "partitionKey", "data")
    frames = encode_frames(entries, ["shardId", "frame_index"], "__i")
    frames.write.parquet(f"{out}/frames")
    frames = spark.read.parquet(f"{out}/frames")
    as_records = frames.select(
        F.lit("frames").alias("streamName"),
        "shardId",
        "partitionKey",
        F.col("frame_index").cast("string").alias("sequenceNumber"),
        F.lit(None).cast("timestamp").alias("approximateArrivalTimestamp"),
        "data",
    )
    decoded = unpack(as_records).select(
        "shardId",
        (F.col("sequenceNumber").cast("bigint") * per_frame + F.col("subSequenceNumber") + 1).alias("pos"),
        F.col("partitionKey").alias("k2"),
        F.col("data").alias("d2"),
        F.col("subSequenceNumber").isNull().alias("undecoded"),
    )
    both = ranked.join(decoded, ["shardId", "pos"], "full_outer")
    same = (
        F.col("partitionKey").eqNullSafe(F.col("k2"))
        & F.col("data").eqNullSafe(F.col("d2"))
        & ~F.coalesce(F.col("undecoded"), F.lit(False))
    )
    per_shard_check = both.groupBy("shardId").agg(F.bool_and(same).alias("same"))
    per_shard_frames = frames.groupBy("shardId").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.bool_and(is_frame_candidate("data")).alias("digests"),
    )
    return per_shard_frames.join(per_shard_check, "shardId", "left").select(
        "shardId",
        "frames",
        "entries",
        (F.coalesce(F.col("same"), F.lit(False)) & F.col("digests")).alias("roundtrip_ok"),
    )


def pack_by_size(rows: DataFrame, order_col: str, max_bytes: int, max_entries: int) -> DataFrame:
    """Pack rows (order_col, partitionKey, data) in order into frames of at most
    ``max_bytes`` bytes and ``max_entries`` entries; a record too large for any
    frame gets one of its own. Partition keys must be distinct.

    Returns frame_index, first (the first record's order value), entries,
    frame_bytes and data (the frame).
    """
    sizes = rows.select(
        order_col, F.octet_length("partitionKey").alias("key_len"), F.octet_length("data").alias("data_len")
    )
    assigned = greedy_frames(sizes, order_col, max_bytes, max_entries)
    framed = rows.join(assigned, order_col)
    framed = framed.withColumn(
        "__i", (F.row_number().over(Window.partitionBy("frame_index").orderBy(order_col)) - 1).cast("int")
    )
    frames = encode_frames(framed.select("frame_index", "__i", "partitionKey", "data", order_col), ["frame_index"], "__i")
    firsts = framed.groupBy("frame_index").agg(F.min(order_col).alias("first"))
    return frames.join(firsts, "frame_index").select(
        "frame_index", "first", "entries", F.octet_length("data").cast("bigint").alias("frame_bytes"), "data"
    )


MAX_RECORD_BYTES = 1_048_576
MAX_FRAME_ENTRIES = 500


def documents_as_records(spark: SparkSession, folder: str) -> DataFrame:
    docs = tables.read_table(spark, folder, "documents").filter(F.col("text").isNotNull())
    return docs.select(
        "doc_id", F.col("doc_id").cast("string").alias("partitionKey"), F.col("text").cast("binary").alias("data")
    )


def documents_large_payload_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Document texts packed in doc_id order into frames of at most 1 MiB and 500 entries."""
    frames = pack_by_size(documents_as_records(spark, folder), "doc_id", MAX_RECORD_BYTES, MAX_FRAME_ENTRIES)
    return frames.select(
        "frame_index", F.col("first").alias("first_doc_id"), "entries", "frame_bytes"
    )
