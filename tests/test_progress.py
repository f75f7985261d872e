"""Consumer progress: lost shards, reconciliation, capped reads and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardstream.operators.progress import DataLossError, read_positions, sync_positions
from shardstream.plans import progress as jobs
from shardstream.plans.reads import PINNED_NOW
from shardstream.session import run_dir

LISTING_DDL = (
    "streamName string, shardId string, parentShardId string, adjacentParentShardId string, "
    "startingHashKey string, endingHashKey string, startingSequenceNumber string, endingSequenceNumber string"
)
POS_DDL = "consumer string, streamName string, shardId string, iteratorType string, iteratorPosition string"


def test_lost_shard_fails_or_is_replaced(spark):
    listing = spark.createDataFrame([("s", "Shard1", None, None, "0", "9", "1", None)], LISTING_DDL)
    pos = spark.createDataFrame([("c", "s", "shard0", "AFTER_SEQUENCE_NUMBER", "5")], POS_DDL)
    with pytest.raises(DataLossError):
        sync_positions(pos, listing, fail_on_data_loss=True)
    got = [tuple(r) for r in sync_positions(pos, listing).collect()]
    assert got == [("c", "s", "Shard1", "TRIM_HORIZON", "")]


def test_sync_walks_to_untracked_ancestors(spark):
    listing = spark.createDataFrame(
        [
            ("s", "p", None, None, "0", "9", "1", "5"),
            ("s", "a", "p", None, "0", "4", "6", "8"),
            ("s", "b", "p", None, "5", "9", "6", None),
            ("s", "c", "a", None, "0", "4", "9", None),
            ("s", "z", None, None, "0", "9", "1", "2"),  # closed, unrelated: not added
        ],
        LISTING_DDL,
    )
    pos = spark.createDataFrame([("c1", "s", "p", "after_sequence_number", "3")], POS_DDL)
    got = {(r.shardId, r.iteratorType, r.iteratorPosition) for r in sync_positions(pos, listing).collect()}
    assert got == {
        ("p", "AFTER_SEQUENCE_NUMBER", "3"),
        ("a", "TRIM_HORIZON", ""),
        ("b", "TRIM_HORIZON", ""),
        ("c", "TRIM_HORIZON", ""),
    }


def test_drain_reads_every_record_once(spark, mid_dir):
    drained = jobs.drain_in_limited_batches(spark, mid_dir)
    # The physical records the reconciled positions select (valid frames with no
    # entries included: they are read, though they yield no user record).
    pos = jobs.consumer_positions(spark, mid_dir, "cp-telemetry-lagging")
    read = read_positions(jobs.consumer_records(spark, mid_dir, pos), pos, PINNED_NOW)
    read = read.select("streamName", "shardId", "sequenceNumber").distinct()
    per_shard = read.groupBy("shardId").count().collect()
    got = {r.shardId: r.total for r in drained.groupBy("shardId").agg(F.sum("physical_records").alias("total")).collect()}
    assert got == {r.shardId: r["count"] for r in per_shard}
    for r in drained.collect():
        assert r.physical_records > 0


def test_fetch_limit_soft_cap(spark, mid_dir):
    rows = jobs.fetch_limit(spark, mid_dir)
    pages = rows.groupBy("shardId", "page").agg(F.count(F.lit(1)).alias("users"))
    by_shard: dict[str, list] = {}
    for r in pages.orderBy("shardId", "page").collect():
        by_shard.setdefault(r.shardId, []).append((r.page, r.users))
    for shard, ps in by_shard.items():
        assert [p for p, _ in ps] == list(range(len(ps)))
        before = 0
        for _, users in ps:
            assert before <= 999
            before += users


def test_capped_runs_continue_without_gap_or_overlap(spark, mid_dir):
    base = run_dir(spark, "capped-runs")
    pos0 = jobs.consumer_positions(spark, mid_dir, "cp-telemetry-lagging")
    rows0 = jobs.run_capped_batch(spark, mid_dir, pos0, base + "/run0")
    pos1 = spark.read.parquet(base + "/run0/next_positions")
    rows1 = jobs.run_capped_batch(spark, mid_dir, pos1, base + "/run1")
    keys0 = {(r.shardId, r.sequenceNumber) for r in rows0.select("shardId", "sequenceNumber").distinct().collect()}
    keys1 = {(r.shardId, r.sequenceNumber) for r in rows1.select("shardId", "sequenceNumber").distinct().collect()}
    assert keys0 and keys1 and not keys0 & keys1
    _, _, batched = jobs._batched(spark, mid_dir, "cp-telemetry-lagging")
    want = {}
    for r in batched.filter("batch < 2").collect():
        want.setdefault(r.batch, set()).add((r.shardId, r.sequenceNumber))
    # Records without user rows (empty frames) are read but leave no row.
    assert keys0 <= want[0] and keys1 <= want[1]
    assert len(want[0] - keys0) + len(want[1] - keys1) < 0.01 * (len(want[0]) + len(want[1]))
