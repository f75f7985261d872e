"""The front-door verbs over the bundled tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shardstream import api
from shardstream.operators.progress import DataLossError
from shardstream.sources import tables
from shardstream.streaming.jobs import run_available


def test_read_and_positions(spark, small_dir):
    rows = api.read(spark, small_dir, {"STREAMNAME": "audit-trail-v1", "startingposition": "earliest"})
    assert rows.columns == ["data", "streamName", "partitionKey", "sequenceNumber", "approximateArrivalTimestamp"]
    assert rows.count() == tables.records(spark, small_dir).filter("streamName = 'audit-trail-v1'").count()
    recs = tables.records(spark, small_dir)
    listing = tables.listing(spark, small_dir)
    pos = tables.positions(spark, small_dir).filter(F.col("consumer") == "cp-telemetry-lagging")
    synced = api.sync_positions(pos, listing)
    assert synced.count() >= pos.count()
    tagged = api.with_generation(recs, listing)
    assert tagged.filter("generation IS NULL").count() == 0
    report = api.backlog(recs, synced, listing)
    assert report.count() == synced.count()
    nxt = api.advance(api.from_positions(recs, synced.drop("consumer"), "SHARD_END"), synced.drop("consumer"), listing)
    assert nxt.count() == synced.count()
    docs = api.to_offsets(synced)
    back = api.from_offsets(docs.withColumn("batchId", F.lit(0)), ["consumer", "batchId"])
    assert back.count() == synced.count()


def test_read_commits_and_limit_per_shard(spark, small_dir):
    import json
    import os

    from shardstream.session import run_dir

    root = run_dir(spark, "api-commits")
    for shard in ("s0", "s1"):
        path = f"{root}/sources/0/shard-commit/7/{shard}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(json.dumps({"shardId": shard, "iteratorType": "shard_end", "iteratorPosition": ""}))
    rows = api.read_commits(spark, root).collect()
    assert sorted((r.batchId, r.shardId, r.iteratorType) for r in rows) == [(7, "s0", "SHARD_END"), (7, "s1", "SHARD_END")]

    recs = tables.records(spark, small_dir).filter(F.col("streamName") == "telemetry-ingest")
    taken = api.limit_per_shard(recs, 99, 25)
    per_page = taken.groupBy("shardId", "page").agg(F.count(F.lit(1)).alias("users")).collect()
    by_shard: dict[str, list] = {}
    for r in sorted(per_page, key=lambda r: (r.shardId, r.page)):
        by_shard.setdefault(r.shardId, []).append(r.users)
    for users in by_shard.values():
        assert all(sum(users[:k]) <= 99 for k in range(len(users)))


def test_offset_document_with_a_lost_shard(spark, small_dir, tmp_path):
    name = "telemetry-ingest"
    log = tables.records(spark, small_dir).filter(F.col("streamName") == name)
    lost, *others = sorted(r.shardId for r in log.select("shardId").distinct().collect())
    log.write.parquet(f"{tmp_path}/{tables.RECORDS}.parquet")
    tables.listing(spark, small_dir).filter(F.col("shardId") != lost).write.parquet(f"{tmp_path}/{tables.LISTING}.parquet")
    start = {"iteratorType": "TRIM_HORIZON", "iteratorPosition": ""}
    document = json.dumps({"metadata": {"streamName": name, "batchId": "1"}} | {shard: start for shard in (lost, *others)})
    options = {"streamName": name, "startingPosition": document, "aggregationEnabled": "false"}
    for reader in (api.read, api.read_stream):
        with pytest.raises(DataLossError, match=lost):
            reader(spark, str(tmp_path), options)
    rest = api.read(spark, str(tmp_path), options | {"failOnDataLoss": "false"})
    assert others and rest.count() == log.filter(F.col("shardId") != lost).count()
    stream = api.read_stream(spark, str(tmp_path), options | {"failondataloss": "false"}, user_records=True)
    run_available(stream.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/checkpoint"))
    assert {r.shardId for r in spark.read.parquet(f"{tmp_path}/out").select("shardId").distinct().collect()} == set(others)
