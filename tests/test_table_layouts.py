"""Streams give the same rows whether a table is one file or a folder of part files; the sink keeps order."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shardstream.operators.projection import with_refusal
from shardstream.sources import tables
from shardstream.streaming import jobs

NAMES = [tables.RECORDS, tables.LISTING, tables.SINK_ROWS, tables.SINK_DELIVERIES]


@pytest.fixture(scope="module")
def parts_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in NAMES:
        tables.read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_source, jobs.payload_count, jobs.stream_dedupe_within_watermark, jobs.ingest_stream_to_table, jobs.mirror_stream,
        jobs.skip_replayed_batch, jobs.stream_windowed_key_counts, jobs.stream_key_sessions, jobs.write_stream_sink,
    ],
    ids=lambda j: j.__name__,
)
def test_same_result_from_part_files(spark, small_dir, parts_dir, job):
    def rows(folder):
        df = job(spark, folder)
        changing = {"approximateArrivalTimestamp", "sequenceNumber"} if job is jobs.write_stream_sink else set()
        return Counter(map(str, df.select(*(c for c in df.columns if c not in changing)).collect()))

    whole = rows(small_dir)
    assert whole and rows(parts_dir) == whole


def test_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.stream_records(spark, str(tmp_path))


def test_first_delivery_is_written_whole(spark, small_dir):
    rows = tables.read_table(spark, small_dir, tables.SINK_DELIVERIES).withColumn("n", F.expr("min(delivery) OVER (PARTITION BY batchId)"))
    valid = with_refusal(rows.where("delivery = n"), check_explicit_key=True).groupBy("batchId").agg(F.count_if(F.col("reason").isNull()).alias("k"))
    got = {r.batchId: r.rows_written for r in jobs.skip_replayed_batch(spark, small_dir).collect()}
    assert got == {r.batchId: r.k for r in valid.collect()}


def _numbered_batches(spark, path, batches):
    schema = "batch long, i long, streamName string, partitionKey string, data binary"
    rows = [(b, i, "checkout-events", f"key {i}", bytearray(f"{b} {i}".encode())) for b in batches for i in range(5)]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(schema)
