"""Bounded reads of one stream from a starting position, unpacked.

``read_slice`` is the general job: filter the log to one stream (pushed down
to the Parquet scan), select each shard's records from its position, and
unpack frames. The named jobs below are the standard consumers of the
bundled log: each fixes a stream and a position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import seq_sort
from shardstream.operators.positions import (
    normalize_type,
    require_stream_name,
    select_from,
    select_from_positions,
    skip_ended,
)
from shardstream.operators.unpack import unpack
from shardstream.sources import tables

UTC = dt.timezone.utc
# The pinned start time ("now") the bundled consumers use for LATEST.
PINNED_NOW = dt.datetime(2026, 3, 20, tzinfo=UTC)


def stream_records(spark: SparkSession, folder: str, stream_name: str | None) -> DataFrame:
    """The physical records of one stream; the name check runs before any read."""
    name = require_stream_name(stream_name)
    return tables.records(spark, folder).filter(F.col("streamName") == name)


def read_slice(
    spark: SparkSession,
    folder: str,
    stream_name: str | None,
    position: str = "latest",
    value: str | None = None,
    now: dt.datetime | None = None,
    shard_id: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Read one stream (optionally one shard) from a position and unpack it.

    With ``ordered``, each shard's rows come in sequence order: rows are
    range-partitioned on (shard, sequence number), so a hot shard spans
    several partitions whose order follows the partition index, and each
    partition is sorted (sequence number by length then string, then
    sub-sequence number).
    """
    normalize_type(position)
    recs = stream_records(spark, folder, stream_name)
    if shard_id is not None:
        recs = recs.filter(F.col("shardId") == shard_id)
    rows = unpack(select_from(recs, position, value, now))
    if ordered:
        keys = [F.col("shardId"), *seq_sort("sequenceNumber"), F.col("subSequenceNumber").asc_nulls_first()]
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return rows


def read_consumer(
    spark: SparkSession,
    folder: str,
    consumer: str,
    default_type: str = "latest",
    now: dt.datetime | None = None,
) -> DataFrame:
    """Read a consumer's stream with each shard at its committed position."""
    pos = tables.positions(spark, folder).filter(F.col("consumer") == consumer)
    streams = [r[0] for r in pos.select("streamName").distinct().collect()]
    if len(streams) != 1:
        raise ValueError(f"consumer {consumer!r} must track exactly one stream, found {streams}")
    recs = stream_records(spark, folder, streams[0])
    return unpack(select_from_positions(recs, pos.drop("consumer"), default_type, None, now))


def start_trim_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of telemetry-ingest, from the oldest retained one."""
    return read_slice(spark, folder, "telemetry-ingest", "trim_horizon")


def start_at_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """checkout-events from 2026-03-15 00:00 UTC (1773532800000 ms), per shard in sequence order."""
    return read_slice(spark, folder, "checkout-events", "at_timestamp", "1773532800000")


def start_latest(spark: SparkSession, folder: str) -> DataFrame:
    """checkout-events from the pinned query start, 2026-03-20 00:00 UTC."""
    return read_slice(spark, folder, "checkout-events", "latest", now=PINNED_NOW)


def start_at_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """audit-trail-v1 shard 2 from sequence number 99999999999999, inclusive."""
    return read_slice(
        spark, folder, "audit-trail-v1", "at_sequence_number", "99999999999999", shard_id="shardId-000000000002"
    )


def start_after_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry-ingest shard 6 strictly after a sequence number; a matching frame is skipped whole."""
    return read_slice(
        spark,
        folder,
        "telemetry-ingest",
        "after_sequence_number",
        "49177439680000000000100600000000000000000000000000000000",
        shard_id="shardId-000000000006",
    )


def skip_ended_shards(spark: SparkSession, folder: str) -> DataFrame:
    """telemetry-ingest without the shards cp-telemetry-agg has finished (SHARD_END)."""
    recs = stream_records(spark, folder, "telemetry-ingest")
    pos = tables.positions(spark, folder).filter(F.col("consumer") == "cp-telemetry-agg").drop("consumer")
    return unpack(skip_ended(recs, pos))


def start_per_shard(spark: SparkSession, folder: str) -> DataFrame:
    """cp-telemetry-mixed's positions; unnamed shards start at LATEST (2026-03-20 00:00 UTC)."""
    return read_consumer(spark, folder, "cp-telemetry-mixed", "latest", PINNED_NOW)
