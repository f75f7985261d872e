"""Continuous jobs over the record log, run with Structured Streaming.

Each job reads the log's table folder as a file stream, runs until all
available input is processed (``availableNow``), and returns what its sink
holds. Checkpoints and outputs live under the session's work folder, so a
rerun with the same folders resumes where the last run stopped.

Append-mode aggregations emit a window or session once the watermark passes
it. When the input ends, the last few hours are still inside the watermark;
the job computes those final groups from the same rows, limited to
arrivals at or after the last watermark, so the result covers the whole input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardstream.operators.sessions import sessions as session_runs
from shardstream.operators.unpack import PHYSICAL_KEY, USER_KEY, distinct_user_rows, unpack
from shardstream.plans.writer import valid_rows
from shardstream.schema import RECORDS_SCHEMA, USER_COLUMNS
from shardstream.session import run_dir
from shardstream.sources import tables
from shardstream.streaming.ingest import ingest, table_rows
from shardstream.streaming.sink import write_stream, writer_batch_id
from shardstream.streaming.source import read_stream

WATERMARK = "3 hours"
# session_window joins arrivals that are exactly the gap apart; 30 idle minutes must split them.
SESSION_GAP = "29 minutes 59 seconds 999 milliseconds 999 microseconds"


def run_available(writer, name: str | None = None):
    """Start a stream writer, process everything available, and wait for it to stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def final_watermark(query) -> dt.datetime | None:
    progress = query.lastProgress or {}
    wm = (progress.get("eventTime") or {}).get("watermark")
    if not wm:
        return None
    return dt.datetime.fromisoformat(wm.replace("Z", "+00:00"))


def dedupe_stream(records: DataFrame, keys: list[str], delay: str = WATERMARK) -> DataFrame:
    """Drop repeated deliveries as they flow, with state bounded by an arrival watermark.

    Rows without an arrival time cannot age out of a watermark; they take a
    separate plain de-duplication (they are rare, and their state is the only
    unbounded part).
    """
    arrival = F.col("approximateArrivalTimestamp")
    timed = (
        records.filter(arrival.isNotNull())
        .withWatermark("approximateArrivalTimestamp", delay)
        .dropDuplicatesWithinWatermark(keys)
    )
    untimed = records.filter(arrival.isNull()).dropDuplicates(keys)
    return timed.unionByName(untimed)


# ---------------------------------------------------------------------------
# Source-side jobs


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read telemetry-ingest from its oldest record as a stream, in the five source columns.

    The option names are given in lower case on purpose: they ignore case.
    """
    base = run_dir(spark, "stream_source")
    opts = {"streamname": "telemetry-ingest", "startingposition": "TRIM_HORIZON"}
    df = read_stream(spark, folder, opts, checkpoint=f"{base}/checkpoint")
    run_available(df.writeStream.format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/checkpoint"
    ))
    return spark.read.schema(df.schema).parquet(f"{base}/out")


def stream_to_table(
    spark: SparkSession,
    folder: str | None,
    stream_name: str,
    out: str,
    checkpoint: str,
    position: str = "TRIM_HORIZON",
    records_dir: str | None = None,
):
    """Append one stream's user records to a Parquet table; resumable from ``checkpoint``.

    A rerun with the same checkpoint continues where the last run stopped: the
    starting position applies only to the first run, and files (and shards)
    that appeared meanwhile are read by the next one.
    """
    opts = {"streamName": stream_name, "startingPosition": position}
    df = read_stream(spark, folder, opts, checkpoint=checkpoint, user_records=True, records_dir=records_dir)
    return run_available(
        df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    )


def ingest_stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry-ingest into a table partitioned by stream and UTC arrival date, each user record once."""
    base = run_dir(spark, "ingest_stream_to_table")
    table = f"{base}/table"
    run_available(ingest(spark, folder, "telemetry-ingest", table, f"{base}/quarantine", f"{base}/checkpoint"))
    return table_rows(spark, table).select(*USER_COLUMNS, "arrival_date")


def payload_count(spark: SparkSession, folder: str) -> DataFrame:
    """The quick-start query: a running count per payload of audit-trail-v1, complete mode.

    Groups are the payload's exact bytes; the result shows them cast to a string.
    """
    base = run_dir(spark, "payload_count")
    df = read_stream(
        spark, folder, {"streamName": "audit-trail-v1", "startingPosition": "trim_horizon"},
        checkpoint=f"{base}/checkpoint",
    )
    counts = df.groupBy("data").count()

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/result")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", f"{base}/checkpoint"
    ))
    result = spark.read.parquet(f"{base}/result")
    return result.select(F.col("data").cast("string").alias("data"), F.col("count").cast("bigint").alias("count"))


def stream_dedupe_within_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The whole log as a stream, repeated deliveries dropped with watermark-bounded state."""
    base = run_dir(spark, "stream_dedupe_within_watermark")
    unique = dedupe_stream(tables.stream_records(spark, folder), PHYSICAL_KEY)
    run_available(unique.writeStream.format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/checkpoint"
    ))
    return spark.read.schema(RECORDS_SCHEMA).parquet(f"{base}/out")


def _timed_user_stream(spark: SparkSession, folder: str, stream_name: str, checkpoint: str) -> DataFrame:
    """A stream's keyed, timed user records, each (shard, sequence number, sub-sequence
    number) once, with the arrival watermark set."""
    rows = read_stream(
        spark, folder, {"streamName": stream_name, "startingPosition": "TRIM_HORIZON"},
        checkpoint=checkpoint, user_records=True,
    )
    rows = rows.filter(F.col("approximateArrivalTimestamp").isNotNull() & F.col("partitionKey").isNotNull())
    return rows.withWatermark("approximateArrivalTimestamp", WATERMARK).dropDuplicatesWithinWatermark(USER_KEY)


def stream_windowed_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """User records per partition key in hourly tumbling windows of arrival, append mode."""
    base = run_dir(spark, "stream_windowed_key_counts")
    rows = _timed_user_stream(spark, folder, "telemetry-ingest", f"{base}/checkpoint")
    counts = (
        rows.groupBy(F.window("approximateArrivalTimestamp", "1 hour"), "partitionKey")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "partitionKey",
            "records",
        )
    )
    q = run_available(counts.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/checkpoint"
    ))
    emitted = spark.read.schema(counts.schema).parquet(f"{base}/out")
    wm = final_watermark(q)
    tail = _batch_user_rows(spark, folder, "telemetry-ingest")
    tail = tail.filter(F.col("approximateArrivalTimestamp").isNotNull() & F.col("partitionKey").isNotNull())
    if wm is not None:
        tail = tail.filter(F.col("approximateArrivalTimestamp") >= F.lit(wm - dt.timedelta(hours=1)))
    tail_counts = (
        tail.groupBy(F.window("approximateArrivalTimestamp", "1 hour"), "partitionKey")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "partitionKey", "records")
    )
    if wm is not None:
        tail_counts = tail_counts.filter(F.col("window_end") > F.lit(wm))
    return emitted.unionByName(tail_counts)


def _batch_user_rows(spark: SparkSession, folder: str, stream_name: str) -> DataFrame:
    recs = tables.records(spark, folder).filter(F.col("streamName") == stream_name)
    return distinct_user_rows(recs, ["partitionKey", "approximateArrivalTimestamp"])


def sessions(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Batch sessions per partition key with gaps under ``gap_minutes`` (skew-safe)."""
    return session_runs(rows, "partitionKey", "approximateArrivalTimestamp", gap_minutes * 60)


def stream_key_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per partition key (30 idle minutes end one), as a streaming job."""
    base = run_dir(spark, "stream_key_sessions")
    rows = _timed_user_stream(spark, folder, "telemetry-ingest", f"{base}/checkpoint")
    grouped = (
        rows.groupBy(F.session_window("approximateArrivalTimestamp", SESSION_GAP), "partitionKey")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "partitionKey",
            F.col("session_window.start").alias("session_start"),
            F.timestamp_micros(F.unix_micros("session_window.end") + 1).alias("session_end"),
            "records",
        )
    )
    run_available(grouped.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/checkpoint"
    ))
    emitted = spark.read.schema(grouped.schema).parquet(f"{base}/out")
    closed = emitted.groupBy("partitionKey").agg(F.max("session_end").alias("__closed"))
    tail = _batch_user_rows(spark, folder, "telemetry-ingest")
    tail = tail.filter(F.col("approximateArrivalTimestamp").isNotNull() & F.col("partitionKey").isNotNull())
    tail = tail.join(closed, "partitionKey", "left").filter(
        F.col("__closed").isNull() | (F.col("approximateArrivalTimestamp") >= F.col("__closed"))
    )
    return emitted.unionByName(sessions(tail.drop("__closed")))


# ---------------------------------------------------------------------------
# Sink-side jobs


def skip_replayed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Write the writer's micro-batches once each, also across a restart.

    The first run writes every batch id once; the second run starts from a new
    checkpoint, so Spark re-delivers everything, and the durable ledger makes
    it write nothing.
    """
    base = run_dir(spark, "skip_replayed_batch")
    listing = tables.listing(spark, folder)
    target = f"{base}/stream"
    for attempt in range(2):
        writer = write_stream(
            tables.stream_sink_deliveries(spark, folder),
            target,
            listing,
            f"{base}/checkpoint-{attempt}",
            batch_col="batchId",
            row_id_col="rowId",
            delivery_col="delivery",
            explicit_keys=True,
            writer="batches",
        )
        run_available(writer)
    written = spark.read.parquet(target).select(*RECORDS_SCHEMA.names)
    user = unpack(written).withColumn("batchId", writer_batch_id("sequenceNumber"))
    per_batch = user.groupBy("batchId").agg(F.count(F.lit(1)).alias("rows_written"))
    src = tables.read_table(spark, folder, tables.SINK_DELIVERIES)
    deliveries = src.groupBy("batchId").agg(F.count_distinct("delivery").cast("int").alias("deliveries"))
    return deliveries.join(per_batch, "batchId", "left").select(
        "batchId", "deliveries", F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written")
    )


def write_stream_sink(spark: SparkSession, folder: str) -> DataFrame:
    """sink_rows written as a stream to their target streams, routed and packed; read back unpacked."""
    base = run_dir(spark, "write_stream_sink")
    listing = tables.listing(spark, folder)
    target = f"{base}/stream"
    src = tables.stream_sink_rows(spark, folder)
    writer = write_stream(
        src, target, listing, f"{base}/checkpoint", {"aggregationEnabled": "true"},
        batch_col="batchId", row_id_col="rowId",
    )
    run_available(writer)
    written = spark.read.parquet(target).select(*RECORDS_SCHEMA.names)
    rows = unpack(written)
    return rows.select("streamName", "shardId", "partitionKey", "data", "sequenceNumber", "approximateArrivalTimestamp")


def mirror_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate checkout-events into checkout-events-mirror, which has the same open shards."""
    base = run_dir(spark, "mirror_stream")
    source_name, target_name = "checkout-events", "checkout-events-mirror"
    listing = tables.listing(spark, folder).filter(F.col("streamName") == source_name)
    mirror_listing = listing.withColumn("streamName", F.lit(target_name))
    rows = read_stream(
        spark, folder, {"streamName": source_name, "startingPosition": "TRIM_HORIZON"},
        checkpoint=f"{base}/checkpoint", user_records=True,
    ).select("partitionKey", "data")
    target = f"{base}/stream"
    for _ in range(2):  # the second run resumes from the checkpoint and writes nothing new
        run_available(write_stream(rows, target, mirror_listing, f"{base}/checkpoint", stream_name=target_name))
    written = spark.read.parquet(target).select(*RECORDS_SCHEMA.names)
    return unpack(written).select("partitionKey", "data")


__all__ = [
    "ingest_stream_to_table",
    "mirror_stream",
    "payload_count",
    "skip_replayed_batch",
    "stream_dedupe_within_watermark",
    "stream_key_sessions",
    "stream_source",
    "stream_to_table",
    "stream_windowed_key_counts",
    "valid_rows",
    "write_stream_sink",
]
