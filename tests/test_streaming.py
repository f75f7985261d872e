"""Streaming jobs against batch brute force over the same rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shardstream.operators.unpack import PHYSICAL_KEY, distinct_records, unpack
from shardstream.plans.writer import valid_rows
from shardstream.sources import tables
from shardstream.streaming import jobs
from shardstream.session import run_dir


def _bag(df):
    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def _same(a, b):
    """Equal as multisets of rows (the inputs here are small)."""
    return _bag(a) == _bag(b.select(*a.columns))


def test_dedupe_stream_equals_batch(spark, small_dir):
    got = jobs.stream_dedupe_within_watermark(spark, small_dir)
    want = distinct_records(tables.records(spark, small_dir)).select(*got.columns)
    assert _same(got, want)


def test_windowed_counts_equal_batch(spark, small_dir):
    got = jobs.stream_windowed_key_counts(spark, small_dir)
    rows = unpack(distinct_records(tables.records(spark, small_dir).filter("streamName = 'telemetry-ingest'")))
    rows = rows.filter(F.col("approximateArrivalTimestamp").isNotNull() & F.col("partitionKey").isNotNull())
    want = rows.groupBy(F.window("approximateArrivalTimestamp", "1 hour"), "partitionKey").agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "partitionKey", "records")
    assert _same(got, want)


def test_sessions_equal_batch(spark, small_dir):
    got = jobs.stream_key_sessions(spark, small_dir)
    rows = unpack(distinct_records(tables.records(spark, small_dir).filter("streamName = 'telemetry-ingest'")))
    rows = rows.filter(F.col("approximateArrivalTimestamp").isNotNull() & F.col("partitionKey").isNotNull())
    assert _same(got, jobs.sessions(rows).select(*got.columns))


def test_payload_count_equals_batch(spark, small_dir):
    got = jobs.payload_count(spark, small_dir)
    rows = unpack(tables.records(spark, small_dir).filter("streamName = 'audit-trail-v1'"))
    want = rows.groupBy("data").count().select(F.col("data").cast("string").alias("data"), "count")
    assert _same(got, want)


def test_stream_source_has_every_user_record(spark, small_dir):
    got = jobs.stream_source(spark, small_dir)
    assert got.columns == ["data", "streamName", "partitionKey", "sequenceNumber", "approximateArrivalTimestamp"]
    want = unpack(tables.records(spark, small_dir).filter("streamName = 'telemetry-ingest'")).select(*got.columns)
    assert _same(got, want)


def test_sink_writes_each_batch_once_and_round_trips(spark, small_dir):
    got = jobs.write_stream_sink(spark, small_dir)
    src = tables.sink_rows(spark, small_dir)
    one = src.dropDuplicates(["batchId", "rowId"])
    kept = valid_rows(one.withColumn("explicitHashKey", F.lit(None).cast("string")))
    assert got.count() == kept.count()
    per_batch = src.groupBy("batchId", "rowId").count().groupBy("batchId").agg(F.max("count").alias("d"))
    replayed = [r.batchId for r in per_batch.filter("d > 1").collect()]
    if not replayed:
        assert _same(got.select("partitionKey", "data"), kept.select("partitionKey", "data"))
    seqs = got.groupBy("shardId", "sequenceNumber").count()
    assert seqs.filter(F.length("sequenceNumber") != 49).count() == 0


def test_skip_replayed_batch_counts(spark, small_dir):
    got = {r.batchId: (r.deliveries, r.rows_written) for r in jobs.skip_replayed_batch(spark, small_dir).collect()}
    src = tables.sink_rows(spark, small_dir)
    one = src.dropDuplicates(["batchId", "rowId"])
    valid = valid_rows(one).groupBy("batchId").count()
    for r in valid.collect():
        assert got[r.batchId][1] == r["count"]


def test_resume_sees_every_record(spark, mid_dir):
    from shardstream.streaming.jobs import stream_to_table

    out = run_dir(spark, "resume-test")
    stream_to_table(spark, mid_dir, "audit-trail-v1", out + "/t", out + "/c")
    stream_to_table(spark, mid_dir, "audit-trail-v1", out + "/t", out + "/c")
    got = spark.read.parquet(out + "/t")
    want = unpack(tables.records(spark, mid_dir).filter("streamName = 'audit-trail-v1'"))
    assert _same(got.select(*PHYSICAL_KEY), want.select(*PHYSICAL_KEY))


def test_source_options_are_checked_before_start(spark, small_dir):
    import pytest

    from shardstream.operators.projection import SchemaError
    from shardstream.schema import SOURCE_SCHEMA
    from shardstream.streaming.source import OptionError, read_stream

    with pytest.raises(ValueError, match="stream name is required"):
        read_stream(spark, small_dir, {"startingPosition": "trim_horizon"})
    with pytest.raises(ValueError, match="stream name is required"):
        read_stream(spark, small_dir, {"streamName": "  "})
    with pytest.raises(SchemaError):
        read_stream(spark, small_dir, {"streamName": "s"}, schema=SOURCE_SCHEMA)
    with pytest.raises(OptionError):
        read_stream(spark, small_dir, {"STREAMNAME": "s", "aggregationEnabled": "yes"})
    df = read_stream(spark, small_dir, {"STREAMNAME": "s", "StartingPosition": "Earliest"})
    assert df.isStreaming and df.columns[0] == "data"


def test_offset_document_start(spark, small_dir):
    from shardstream.streaming.source import read_stream

    doc = (
        '{"metadata":{"batchId":"3","streamName":"elsewhere"},'
        '"shardId-000000000000":{"iteratorType":"TRIM_HORIZON","iteratorPosition":""}}'
    )
    df = read_stream(spark, small_dir, {"streamName": "audit-trail-v1", "startingPosition": doc}, user_records=True)
    out = run_dir(spark, "offset-doc-start")
    q = df.writeStream.format("parquet").option("path", out + "/t").option("checkpointLocation", out + "/c")
    q.trigger(availableNow=True).start().awaitTermination()
    got = spark.read.parquet(out + "/t")
    want = unpack(tables.records(spark, small_dir).filter("streamName = 'audit-trail-v1' AND shardId = 'shardId-000000000000'"))
    # Unnamed shards start at LATEST (now), which lies after this log's records.
    assert got.count() == want.count()


def test_ingest_writes_each_user_record_once(spark, small_dir):
    got = jobs.ingest_stream_to_table(spark, small_dir)
    assert got.count() == got.select("streamName", "shardId", "sequenceNumber", "subSequenceNumber").distinct().count()
    want = unpack(distinct_records(tables.records(spark, small_dir).filter("streamName = 'telemetry-ingest'")))
    assert _same(got.drop("arrival_date"), want)
    bad_dates = got.filter(
        F.col("approximateArrivalTimestamp").isNotNull()
        & (F.col("arrival_date") != F.to_date(F.col("approximateArrivalTimestamp")))
    )
    assert bad_dates.count() == 0


def test_mirror_equals_source_minus_refused(spark, small_dir):
    from shardstream.operators.projection import refusal_reason

    got = jobs.mirror_stream(spark, small_dir)
    src = unpack(tables.records(spark, small_dir).filter("streamName = 'checkout-events'")).select("partitionKey", "data")
    kept = src.withColumn("explicitHashKey", F.lit(None).cast("string")).filter(refusal_reason().isNull())
    assert _same(got, kept.select("partitionKey", "data"))
